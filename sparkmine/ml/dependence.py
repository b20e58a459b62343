"""Which categorical inputs tell something about a target: layered G-tests, direct neighbours and the Markov blanket.

Counting runs on Spark. Rows are first reduced to distinct profiles with a
count; a test then groups the profiles by the levels of the inputs it is
conditioned on, and one job serves all tests of a search step. Only one
statistic per test reaches the driver, however many layers the conditioning
inputs form.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.ml.distributions import chi2_sf

# Gains this close to each other, or to zero, count as equal.
EQUAL = 1e-6


def profiles(data: DataFrame, target: str, names: Sequence[str]) -> DataFrame:
    """Distinct combinations of target and inputs with their row count ``_n``, cached for repeated tests."""
    return data.groupBy(target, *names).agg(F.count(F.lit(1)).alias("_n")).cache()


def layered_tests(counted: DataFrame, target: str, tests: Sequence[tuple[str, Sequence[str]]]) -> list[tuple[float, int]]:
    """(G2, degrees of freedom) of each input against the target within the levels of its given inputs.

    ``tests`` lists (input, given inputs). G2 = 2 sum of observed x ln(observed
    / expected) over non-empty cells, and df = (input levels - 1) x (target
    levels - 1), both computed per layer and summed.
    """
    if not tests:
        return []
    names = sorted({v for x, given in tests for v in (x, *given)})
    plan = [{"test": k, "x": names.index(x), "given": [names.index(g) for g in given]} for k, (x, given) in enumerate(tests)]
    wanted = F.from_json(F.lit(json.dumps(plan)), "array<struct<test: int, x: int, given: array<int>>>")
    level = F.array(*[F.col(v).cast("string") for v in names])
    rows = F.transform(wanted, lambda t: F.struct(
        t["test"].alias("test"), F.get(level, t["x"]).alias("x"), F.transform(t["given"], lambda g: F.get(level, g)).alias("layer")))
    cell = counted.select(F.col(target).alias("c"), "_n", F.explode(rows).alias("_s")).groupBy(
        "_s.test", "_s.layer", "_s.x", "c").agg(F.sum("_n").alias("n"))
    total = lambda *more: F.sum("n").over(Window.partitionBy("test", "layer", *more))
    term = F.col("n") * F.log(F.col("n") * total() / (total("x") * total("c")))
    layers = cell.withColumn("term", term).groupBy("test", "layer").agg(
        F.sum("term").alias("g2"), ((F.size(F.collect_set("x")) - 1) * (F.size(F.collect_set("c")) - 1)).alias("df"))
    found = {r["test"]: (max(2.0 * r["g2"], 0.0), int(r["df"])) for r in layers.groupBy("test").agg(
        F.sum("g2").alias("g2"), F.sum("df").alias("df")).collect()}
    return [found.get(k, (0.0, 0)) for k in range(len(tests))]


def p_value(g2: float, df: int) -> float:
    """Upper-tail chi-square probability; 1 without degrees of freedom."""
    return chi2_sf(g2, df) if df else 1.0


def direct_neighbours(counted: DataFrame, target: str, names: Sequence[str], alpha: float = 0.05) -> list[dict]:
    """One record per input: its test, and the other input, if any, that explains its dependence on the target away."""
    tests = [(x, []) for x in names] + [(x, [z]) for x in names for z in names if z != x]
    found = dict(zip([(x, *given) for x, given in tests], layered_tests(counted, target, tests)))
    out = []
    for x in names:
        g2, df = found[(x,)]
        dependent = p_value(g2, df) < alpha
        separator = None
        if dependent and len(names) > 1:
            chances = {z: p_value(*found[(x, z)]) for z in sorted(names) if z != x}
            likeliest = max(chances, key=chances.get)
            separator = likeliest if chances[likeliest] >= alpha else None
        out.append({"column_name": x, "g2": g2, "df": df, "dependent": int(dependent), "separated_by": separator,
                    "selected": int(dependent and separator is None)})
    return out


def markov_blanket(counted: DataFrame, target: str, names: Sequence[str]) -> list[dict]:
    """Grow-shrink search for the inputs that together tell all there is to know about the target.

    An input's gain is G2 - 2 df given the inputs chosen so far. The search
    adds the highest gain while it is positive, then removes the lowest while
    it is not. Each step is one counting job.
    """
    def gains(inputs: list[str], chosen: list[str]) -> dict[str, float]:
        given = [(x, [s for s in chosen if s != x]) for x in inputs]
        return {x: g2 - 2 * df for x, (g2, df) in zip(inputs, layered_tests(counted, target, given))}

    names, chosen, grown, shrunk = sorted(names), [], {}, {}
    while len(chosen) < len(names):
        left = gains([x for x in names if x not in chosen], chosen)
        best = next(x for x in left if left[x] >= max(left.values()) - EQUAL)
        if left[best] <= EQUAL:
            break
        chosen.append(best)
        grown[best] = len(grown) + 1
    while chosen:
        held = gains(sorted(chosen), chosen)
        worst = next(x for x in held if held[x] <= min(held.values()) + EQUAL)
        if held[worst] > EQUAL:
            break
        chosen.remove(worst)
        shrunk[worst] = len(shrunk) + 1
    final = gains(names, chosen)
    return [{"column_name": x, "grow_step": grown.get(x), "shrink_step": shrunk.get(x), "in_blanket": int(x in chosen),
             "gain": final[x]} for x in names]
