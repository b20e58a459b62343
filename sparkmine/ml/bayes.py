"""Discrete Bayesian network classifiers: naive, tree-augmented, parent-child and Markov blanket.

Counting runs on Spark: one grouped aggregate gives n(var, value, class) and
one gives n(var_i, value_i, var_j, value_j, class) for every input pair, so
the cost is linear in rows and the results are bounded by the number of
category combinations, not by the data. Structure search (mutual
information, a Chow-Liu maximum spanning tree) then runs on those
small count tables on the driver; the parent-child and Markov-blanket
structures take their inputs from ``sparkmine.ml.dependence``. Scoring is a narrow projection: each
input's conditional log-probabilities enter as a map literal looked up by
the row's value (and its tree parent's value), with no join or shuffle.

Probabilities use add-one (Laplace) smoothing over each input's categories.
A missing value is a category of its own.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.ml.dependence import direct_neighbours, layered_tests, markov_blanket, profiles

MISSING = "_MISSING_"
STRUCTURES = ["naive", "tree_augmented", "parent_child", "markov_blanket"]


def categorical(df: DataFrame, inputs: dict[str, Column], target: str, keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., _c, inputs as text with missing as its own category)."""
    return df.select(*keep, F.col(target).cast("int").alias("_c"),
                     *[F.coalesce(e.cast("string"), F.lit(MISSING)).alias(n) for n, e in inputs.items()])


@dataclass
class Counts:
    classes: dict[int, int]
    single: dict[tuple[str, str, int], int]
    pairs: dict[tuple[str, str, str, str, int], int]
    levels: dict[str, list[str]]
    n: int

    @classmethod
    def of(cls, data: DataFrame, names: Sequence[str]) -> "Counts":
        names = list(names)
        one = F.explode(F.array(*[F.struct(F.lit(v).alias("var"), F.col(v).alias("val")) for v in names]))
        single = data.select("_c", one.alias("_s")).groupBy("_c", "_s.var", "_s.val").count().collect()
        two = F.explode(F.array(*[
            F.struct(F.lit(a).alias("a"), F.col(a).alias("va"), F.lit(b).alias("b"), F.col(b).alias("vb"))
            for i, a in enumerate(names) for b in names[i + 1:]
        ])) if len(names) > 1 else None
        pairs = [] if two is None else data.select("_c", two.alias("_p")).groupBy(
            "_c", "_p.a", "_p.va", "_p.b", "_p.vb").count().collect()
        classes: dict[int, int] = defaultdict(int)
        levels: dict[str, set] = defaultdict(set)
        s = {}
        for r in single:
            s[(r["var"], r["val"], r["_c"])] = r["count"]
            levels[r["var"]].add(r["val"])
            if r["var"] == names[0]:
                classes[r["_c"]] += r["count"]
        p = {}
        for r in pairs:
            p[(r["a"], r["va"], r["b"], r["vb"], r["_c"])] = r["count"]
            p[(r["b"], r["vb"], r["a"], r["va"], r["_c"])] = r["count"]
        return cls(dict(classes), s, p, {k: sorted(v) for k, v in levels.items()}, sum(classes.values()))

    def mutual_information(self, var: str) -> float:
        """I(var; class) in nats."""
        out = 0.0
        for (v, val, c), k in self.single.items():
            if v != var:
                continue
            nv = sum(self.single.get((var, val, cc), 0) for cc in self.classes)
            out += k / self.n * math.log(k * self.n / (nv * self.classes[c]))
        return out

    def conditional_mi(self, a: str, b: str) -> float:
        """I(a; b | class) in nats."""
        out = 0.0
        for (x, va, y, vb, c), k in self.pairs.items():
            if x != a or y != b:
                continue
            na = self.single[(a, va, c)]
            nb = self.single[(b, vb, c)]
            out += k / self.n * math.log(k * self.classes[c] / (na * nb))
        return out


def chow_liu(counts: Counts, names: Sequence[str]) -> dict[str, str | None]:
    """Tree parent of each input: maximum spanning tree on I(a; b | class), rooted at the first input."""
    names = list(names)
    if not names:
        return {}
    parent = {names[0]: None}
    best = {v: (counts.conditional_mi(names[0], v), names[0]) for v in names[1:]}
    while best:
        v = max(best, key=lambda k: (best[k][0], -names.index(k)))
        parent[v] = best.pop(v)[1]
        for u in best:
            w = counts.conditional_mi(v, u)
            if w > best[u][0]:
                best[u] = (w, v)
    return parent


def blanket_links(counted: DataFrame, names: Sequence[str], near: Sequence[str]) -> tuple[list[str], dict[str, str]]:
    """(children of the class, other parent per child) of the class's Markov blanket.

    Members of the blanket that are directly linked to the class are its
    children. Each other member becomes the second parent of the child given
    which it tells most about the class; a member that finds no free child is
    linked to the class itself.
    """
    blanket = [r["column_name"] for r in markov_blanket(counted, "_c", names) if r["in_blanket"]]
    children = [v for v in blanket if v in near] or blanket or list(names)
    others = [v for v in blanket if v not in children]
    links = [(v, c) for v in others for c in children]
    told = dict(zip(links, (g2 - 2 * df for g2, df in layered_tests(counted, "_c", [(v, [c]) for v, c in links]))))
    parents: dict[str, str] = {}
    for v in others:
        free = [c for c in children if c not in parents and c not in others]
        if free:
            parents[max(free, key=lambda c: told[(v, c)])] = v
        else:
            children.append(v)
    return children, parents


@dataclass
class BayesNet:
    """Class node with input children; each child has at most one other input as parent.

    A parent need not be a child of the class itself: in a Markov blanket it may
    bear on the class only through the child that both share.
    """

    structure: str
    target: str
    inputs: list[str]
    parents: dict[str, str | None] = field(default_factory=dict)
    counts: Counts | None = None

    @property
    def edges(self) -> list[tuple[str, str]]:
        out = [(self.target, v) for v in self.inputs]
        out += [(p, v) for v, p in self.parents.items() if p is not None]
        return out

    @classmethod
    def fit(cls, data: DataFrame, names: Sequence[str], target: str, structure: str, alpha: float = 0.05) -> "BayesNet":
        counts = Counts.of(data, names)
        names = list(names)
        if structure == "naive":
            chosen, parents = names, {}
        elif structure == "tree_augmented":
            chosen, parents = names, chow_liu(counts, names)
        else:
            counted = profiles(data, "_c", names)
            near = [r["column_name"] for r in direct_neighbours(counted, "_c", names, alpha) if r["selected"]]
            if structure == "parent_child":
                chosen, parents = near or names, {}
            else:
                chosen, parents = blanket_links(counted, names, near)
            counted.unpersist()
        return cls(structure, target, chosen, {v: parents.get(v) for v in chosen}, counts)

    def _log_table(self, var: str) -> Column:
        """Map from '<value>|<parent value>' to [log P(value | c=0, parent), log P(value | c=1, parent)]."""
        cnt, lv = self.counts, self.counts.levels[var]
        par = self.parents.get(var)
        entries = []
        for val in lv:
            for pv in (cnt.levels[par] if par else [""]):
                logs = []
                for c in (0, 1):
                    if par:
                        num = cnt.pairs.get((var, val, par, pv, c), 0) + 1
                        den = cnt.single.get((par, pv, c), 0) + len(lv)
                    else:
                        num = cnt.single.get((var, val, c), 0) + 1
                        den = cnt.classes.get(c, 0) + len(lv)
                    logs.append(math.log(num / den))
                entries += [F.lit(f"{val}|{pv}"), F.array(F.lit(logs[0]), F.lit(logs[1]))]
        return F.create_map(*entries)

    def posterior(self) -> Column:
        """P(class = 1 | inputs) for rows of ``categorical`` data; unseen values fall back to smoothing."""
        n0, n1 = self.counts.classes.get(0, 0), self.counts.classes.get(1, 0)
        score = F.lit(math.log((n1 + 1) / (n0 + n1 + 2)) - math.log((n0 + 1) / (n0 + n1 + 2)))
        for v in self.inputs:
            par = self.parents.get(v)
            key = F.concat(F.col(v), F.lit("|"), F.col(par) if par else F.lit(""))
            pair = self._log_table(v)[key]
            score = score + F.coalesce(pair[1] - pair[0], F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-score))
