"""Digit image jobs: array functions, noise masks, preprocessing, scale normalisation and profiles.

Pure array arithmetic uses Spark's higher-order functions; neighbourhood
operations (crop, centre, resize, local patterns) run as numpy over each
Arrow batch of images.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.keys import hash_uniform
from sparkmine.operators import images as im
from sparkmine.operators.ordering import block_id as number_blocks
from sparkmine.operators.ordering import join_null_safe, take_positions as pick_positions, zip_rows as zip_by_position
from sparkmine.operators.reshape import pack_vector as pack, unpack_vector
from sparkmine.sources.tables import read_table

SIDE = 28


def digits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "digit_images")


def fn_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, indexing, element-wise scaling, ink count and the name of the first inked position."""
    d = digits(spark, data_dir)
    first_ink = F.array_position(F.transform("pixels", lambda x: x > 0), True)
    return d.select(
        "image_id",
        F.size("pixels").cast("int").alias("n"),
        F.element_at("pixels", 1).alias("first"),
        F.element_at("pixels", 393).alias("middle"),
        F.transform("pixels", lambda x: x / F.lit(255.0)).alias("scaled"),
        F.size(F.filter("pixels", lambda x: x > 0)).cast("int").alias("n_ink"),
        F.when(first_ink > 0, F.concat(F.lit("pixel"), (first_ink - 1).cast("string"))).alias("first_ink_name"),
    )


def masked(d: DataFrame, rate: float = 0.05, seed: int = 12345) -> DataFrame:
    """Each element zeroed with probability ``rate``, decided by a hash of (seed, image_id, position)."""
    return d.select(
        "image_id",
        F.transform("pixels", lambda x, i: F.when(hash_uniform(F.col("image_id"), seed, i) < rate, F.lit(0)).otherwise(x)).alias("pixels"),
    )


def mask_noise(spark: SparkSession, data_dir: str, rate: float = 0.05, seed: int = 12345) -> DataFrame:
    """Corrupted copy of every image for denoising training."""
    return masked(digits(spark, data_dir), rate, seed)


def drop_zero_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions zero in every image are dropped; element-wise min and max come from one grouped pass."""
    d = digits(spark, data_dir)
    ext = d.select(F.posexplode("pixels").alias("pos", "v")).groupBy("pos").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    kept = sorted(r["pos"] for r in ext.where("NOT (lo = 0 AND hi = 0)").select("pos").collect())
    kept_lit = F.array(*[F.lit(p) for p in kept]) if kept else F.array().cast("array<int>")
    return d.select(
        "image_id",
        kept_lit.alias("kept_positions"),
        F.transform(kept_lit, lambda p: F.col("pixels")[p]).alias("pixels"),
    )


# DuckDB statement: one 1/0 indicator per image and label level, missing labels kept missing.
TARGET_INDICATORS_SQL = """
SELECT image_id, level, CASE WHEN label IS NULL THEN NULL WHEN label = level THEN 1 ELSE 0 END AS value
FROM digit_images, (SELECT DISTINCT label AS level FROM digit_images WHERE label IS NOT NULL)
"""


def target_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """1/0 per image and label level present in the table; null where the label is null."""
    d = digits(spark, data_dir)
    levels = sorted(r[0] for r in d.select("label").where(F.col("label").isNotNull()).distinct().collect())
    lv = F.explode(F.array(*[F.lit(x) for x in levels])).alias("level")
    return d.select("image_id", "label", lv).select(
        "image_id", F.col("level").cast("int"),
        F.when(F.col("label").isNull(), F.lit(None)).when(F.col("label") == F.col("level"), 1).otherwise(0).cast("int").alias("value"),
    )


# DuckDB statement: blocks of ten images in image_id order.
BLOCK_ID_SQL = """
SELECT image_id, CAST(ceil(row_number() OVER (ORDER BY image_id) / 10.0) AS BIGINT) AS block FROM digit_images
"""


def block_id(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Blocks of ten images in image order."""
    return number_blocks(digits(spark, data_dir).select("image_id"), ["image_id"], size)


def take_positions(spark: SparkSession, data_dir: str, positions=(1, 2, 2, 10, 1000000)) -> DataFrame:
    """Images at given ordinals by image order, repeats allowed, in list order."""
    out = pick_positions(digits(spark, data_dir).select("image_id", "label"), ["image_id"], list(positions))
    return out.select("seq", "position", "image_id", "label")


def zip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digit images and photos side by side by position in image order."""
    left = digits(spark, data_dir).select(F.col("image_id").alias("left_image_id"), "label", F.col("image_id"))
    right = read_table(spark, data_dir, "photos").select("image_id", "orig_name")
    z = zip_by_position(left.drop("image_id").withColumn("_o", F.col("left_image_id")), right, ["_o"], ["image_id"])
    return z.select("position", "left_image_id", "image_id", "label", "orig_name")


def pixels_to_points_of(df: DataFrame, id_col: str, width, height, invert: bool = False, base: int = 1) -> DataFrame:
    """One row per pixel: x = column + base, y = rows below + base (bottom row = base), z."""
    w = F.col(width) if isinstance(width, str) else F.lit(width)
    h = F.col(height) if isinstance(height, str) else F.lit(height)
    e = df.select(id_col, w.alias("_w"), h.alias("_h"), F.posexplode("pixels").alias("_i", "_v"))
    z = (F.lit(255) - F.col("_v")) if invert else F.col("_v")
    return e.select(
        id_col,
        (F.pmod(F.col("_i"), F.col("_w")) + base).cast("int").alias("x"),
        (F.col("_h") - F.floor(F.col("_i") / F.col("_w")) - 1 + base).cast("int").alias("y"),
        z.cast("int").alias("z"),
    )


def points_to_pixels_of(points: DataFrame, id_col: str, width: int, height: int, base: int = 1) -> DataFrame:
    """Row-major vectors from point rows; absent cells are 0 (each image's points are bounded by its size)."""
    idx = (F.lit(height) - 1 - (F.col("y") - base)) * F.lit(width) + (F.col("x") - base)
    g = points.groupBy(id_col).agg(F.map_from_entries(F.collect_list(F.struct(idx.cast("int"), F.col("z")))).alias("_m"))
    return g.select(
        id_col, F.lit(width).alias("width"), F.lit(height).alias("height"),
        F.transform(F.sequence(F.lit(0), F.lit(width * height - 1)), lambda i: F.coalesce(F.col("_m")[i], F.lit(0))).alias("pixels"),
    )


def points_to_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digit vectors rebuilt from their inked points (z > 0)."""
    pts = pixels_to_points_of(digits(spark, data_dir), "image_id", SIDE, SIDE).where("z > 0")
    return points_to_pixels_of(pts, "image_id", SIDE, SIDE)


def pack_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixel vectors unpacked to numbered columns in long form; packing back is checked to give the originals."""
    d = digits(spark, data_dir)
    long = unpack_vector(d, ["image_id"], "pixels", "pixel").cache()
    back = pack(long, ["image_id"], "pixel", "packed")
    bad = back.join(d, "image_id").where(~(F.col("packed") == F.col("pixels"))).limit(1).count()
    if bad:
        raise ValueError("pack_vector: packing the long form back did not give the original vectors")
    return long


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean vector, RMS spread and largest distance to the centre per label group."""
    d = digits(spark, data_dir).select("label", F.transform("pixels", lambda x: x.cast("double")).alias("x"))
    means = d.select("label", F.posexplode("x").alias("pos", "v")).groupBy("label", "pos").agg(F.avg("v").alias("m"))
    centres = means.groupBy("label").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "m"))), lambda s: s["m"]).alias("centre")
    )
    j = join_null_safe(d, centres, ["label"])
    sq = F.aggregate(F.zip_with("x", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v)
    per = j.select("label", "centre", sq.alias("d2"))
    return per.groupBy("label").agg(
        F.count(F.lit(1)).alias("size"), F.first("centre").alias("centre"),
        F.sqrt(F.avg("d2")).alias("rms_spread"), F.sqrt(F.max("d2")).alias("max_distance"),
    )


def local_binary_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """256-bin local binary pattern histogram per image."""
    d = digits(spark, data_dir).select("image_id", "pixels")

    def part(batches):
        for pdf in batches:
            hists = [im.local_binary_histogram(np.asarray(p, dtype=np.int64).reshape(SIDE, SIDE)).tolist() for p in pdf["pixels"]]
            yield pd.DataFrame({"image_id": pdf["image_id"], "histogram": hists})

    return d.mapInPandas(part, "image_id long, histogram array<long>")


def preprocess_batch(pdf: pd.DataFrame, threshold: float = 0) -> pd.DataFrame:
    rows = []
    for image_id, label, pixels in zip(pdf["image_id"], pdf["label"], pdf["pixels"]):
        full = np.asarray(pixels, dtype=np.int64).reshape(SIDE, SIDE)
        density = float(full.mean())
        img = full[1:, 1:].copy()
        img[img < threshold] = 0
        box = im.ink_box(img, threshold)
        if box is None:
            rows.append((image_id, label, density, None, None, None, None, img.ravel().tolist()))
            continue
        c0, c1, r0, r1 = box
        mc, mr = im.round_half_up((c0 + c1) / 2.0), im.round_half_up((r0 + r1) / 2.0)
        moved = im.shift(img, 14 - mr, 14 - mc)
        rows.append((image_id, label, density, c0, c1, r0, r1, moved.ravel().tolist()))
    out = pd.DataFrame(rows, columns=["image_id", "label", "density", "min_col", "max_col", "min_row", "max_row", "pixels"])
    for c in ["min_col", "max_col", "min_row", "max_row"]:
        out[c] = out[c].astype("Int32")
    out["label"] = out["label"].astype("Int32")
    return out


PREPROCESS_SCHEMA = ("image_id long, label int, density double, min_col int, max_col int, min_row int, max_row int, "
                     "pixels array<int>")


def preprocessed(d: DataFrame, threshold: float = 0) -> DataFrame:
    return d.select("image_id", "label", "pixels").mapInPandas(
        lambda it: (preprocess_batch(p, threshold) for p in it), PREPROCESS_SCHEMA
    )


def digit_preprocess(spark: SparkSession, data_dir: str, threshold: float = 0) -> DataFrame:
    """Density, 27 x 27 crop, ink box and centring of the box midpoint on cell (14, 14)."""
    return preprocessed(digits(spark, data_dir), threshold)


def normalize_batch(pdf: pd.DataFrame, box: int = 21, frame: int = 27, border: int = 3, skinny_col: int = 10) -> pd.DataFrame:
    out = []
    for pixels in pdf["pixels"]:
        img = np.asarray(pixels, dtype=float).reshape(frame, frame)
        b = im.ink_box(img)
        res = np.zeros((frame, frame))
        if b is not None:
            c0, c1, r0, r1 = b
            src = img if c0 >= skinny_col else img[r0 - 1:r1, c0 - 1:c1]
            res[border:border + box, border:border + box] = im.resize_bilinear(src, box, box)
        out.append(np.clip(np.rint(res), 0, 255).astype(int).ravel().tolist())
    return pd.DataFrame({"image_id": pdf["image_id"], "pixels": out})


def normalized(pre: DataFrame) -> DataFrame:
    return pre.select("image_id", "pixels").mapInPandas(lambda it: (normalize_batch(p) for p in it), "image_id long, pixels array<int>")


def normalize_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred digits with the ink box resized to 21 x 21 inside a 27 x 27 frame (bilinear)."""
    return normalized(preprocessed(digits(spark, data_dir)))
