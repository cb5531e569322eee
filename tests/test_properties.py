"""Properties checked against brute-force versions on small generated tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from procurelens.operators import metrics, reports
from procurelens.operators.ordering import in_ranges, with_positions
from procurelens.operators.quantiles import exact_quantiles, grouped_quantiles
from procurelens.operators.sampling import assign_folds, assign_split
from procurelens.sources.schemas import BEGIN_INVENTORY, END_INVENTORY, PURCHASE_PRICES, PURCHASES


def _rows(spark, schema, dicts):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(d.get(n) for n in names) for d in dicts], schema)


@pytest.fixture(scope="module")
def generated(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        label = 1 if rnd.random() < 0.3 else 0
        value = rnd.choice([None, rnd.randint(0, 50), rnd.randint(0, 5)])
        rows.append((i % 97, f"k{i % 131}", label, value))
    rows += rows[:15]  # repeated rows
    return spark.createDataFrame(rows, "a long, b string, label int, v long")


def test_split_is_exact_and_partition_independent(spark, generated):
    keys = [F.col("a"), F.col("b"), F.col("v")]
    split = assign_split(generated, keys, test_share=0.2, seed=42, strata=["label"])
    counts = {(r.label, r.split): r.n for r in split.groupBy("label", "split").agg(F.count("*").alias("n")).collect()}
    for label in (0, 1):
        n = counts.get((label, "test"), 0) + counts.get((label, "train"), 0)
        assert counts[(label, "test")] == math.ceil(0.2 * n - 1e-9)
    again = assign_split(generated.repartition(7), keys, test_share=0.2, seed=42, strata=["label"])

    def as_multiset(df):
        return sorted(tuple(r) for r in df.select("a", "b", "v", "label", "split").collect())

    assert as_multiset(split) == as_multiset(again)
    other = assign_split(generated, keys, test_share=0.2, seed=7, strata=["label"])
    assert as_multiset(split) != as_multiset(other)


def test_unstratified_split_uses_integer_ceiling(spark):
    df = spark.range(35).select(F.col("id").alias("a"))
    split = assign_split(df, [F.col("a")], test_share=0.2, seed=1)
    assert split.where(F.col("split") == "test").count() == 7


def test_folds_are_balanced_within_class(spark, generated):
    folded = assign_folds(generated, [F.col("a"), F.col("b"), F.col("v")], "label", folds=5, seed=42)
    sizes = {}
    for r in folded.groupBy("label", "fold").agg(F.count("*").alias("n")).collect():
        sizes.setdefault(r.label, []).append(r.n)
    for label, per_fold in sizes.items():
        assert len(per_fold) == 5 and max(per_fold) - min(per_fold) <= 1


def test_bucketed_positions_match_a_single_window(spark, generated):
    df = generated.withColumn("w", F.coalesce(F.col("v"), F.lit(-1)))
    bucketed = in_ranges(df, [F.col("w").desc()], ranges=7)
    assert bucketed.select("__b").distinct().count() > 3
    order = [F.col("w").desc(), F.col("a").asc(), F.col("b").asc()]
    got = with_positions(bucketed, order, "__b", running=["a"], rank_order=[F.col("w").desc()])
    window = Window.orderBy(*order)
    expected = df.select(
        "a", "b", "w",
        F.row_number().over(window).alias("position"),
        F.rank().over(Window.orderBy(F.col("w").desc())).alias("rank"),
        F.sum("a").over(window.rowsBetween(Window.unboundedPreceding, 0)).alias("cum_a"),
    )
    cols = ["a", "b", "w", "position", "rank", "cum_a"]
    assert sorted(tuple(r) for r in got.select(cols).collect()) == sorted(tuple(r) for r in expected.select(cols).collect())


def test_exact_quantiles_match_numpy(spark, generated):
    got = exact_quantiles(generated, ["v", "a"], [0.0, 0.25, 0.5, 0.75, 1.0], group="label",
                          rows_per_bucket=20)
    pdf = generated.toPandas()
    for label in (0, 1):
        for col in ("v", "a"):
            values = pdf[pdf.label == label][col].dropna().to_numpy(dtype=float)
            expected = np.percentile(values, [0, 25, 50, 75, 100])
            assert [got[(col, label)][p] for p in (0.0, 0.25, 0.5, 0.75, 1.0)] == pytest.approx(list(expected))


def test_ungrouped_exact_quantiles_match_numpy(spark, generated):
    got = exact_quantiles(generated, ["v", "a"], [0.1, 0.5, 0.9], rows_per_bucket=25)
    pdf = generated.toPandas()
    for col in ("v", "a"):
        expected = np.percentile(pdf[col].dropna().to_numpy(dtype=float), [10, 50, 90])
        assert [got[(col, None)][p] for p in (0.1, 0.5, 0.9)] == pytest.approx(list(expected))


def test_top_margins_match_all_pairs(spark):
    rnd = random.Random(3)
    descs = ["X", "x", "X ", "Y", None]
    lines = [{"Description": rnd.choice(descs), "PurchasePrice": rnd.choice([None, Decimal(rnd.randint(1, 9))])} for _ in range(60)]
    prices = [{"Description": rnd.choice(descs), "Price": rnd.choice([None, Decimal(rnd.randint(5, 15))])} for _ in range(25)]
    p, pp = _rows(spark, PURCHASES, lines), _rows(spark, PURCHASE_PRICES, prices)
    pairs = []
    for a in lines:
        for b in prices:
            if a["Description"] is not None and a["Description"] == b["Description"]:
                profit = None if a["PurchasePrice"] is None or b["Price"] is None else b["Price"] - a["PurchasePrice"]
                pairs.append((a["Description"], a["PurchasePrice"], b["Price"], profit))

    def key(r):
        return (r[3] is None, -(r[3] or 0), r[0], r[1] is None, r[1] or 0, r[2] is None, -(r[2] or 0))

    for distinct in (False, True):
        candidates = sorted(set(pairs) if distinct else pairs, key=key)[:10]
        got = [tuple(r) for r in reports.top_margins(p, pp, distinct=distinct).collect()]
        assert got == candidates


def test_stock_reports_match_pairwise_sums(spark):
    rnd = random.Random(5)
    ids = ["1_A", "2_B", "3_C", "4_D", None]
    begin = [{"InventoryId": rnd.choice(ids), "Store": rnd.randint(1, 3), "Description": rnd.choice(["p", "q", None]),
              "onHand": rnd.choice([None, rnd.randint(-3, 30)])} for _ in range(40)]
    end = [{"InventoryId": rnd.choice(ids), "onHand": rnd.choice([None, rnd.randint(0, 30)])} for _ in range(30)]
    b, e = _rows(spark, BEGIN_INVENTORY, begin), _rows(spark, END_INVENTORY, end)
    expected = {}
    for x in begin:
        for y in end:
            if x["InventoryId"] is not None and x["InventoryId"] == y["InventoryId"]:
                acc = expected.setdefault(x["Store"], [None, None])
                if x["onHand"] is not None:
                    acc[0] = (acc[0] or 0) + x["onHand"]
                if y["onHand"] is not None:
                    acc[1] = (acc[1] or 0) + y["onHand"]
    got = {r.Store: [r.beginning_inventory, r.ending_inventory] for r in reports.inventory_change_by_store(b, e).collect()}
    assert got == expected


def test_date_parsing_matches_a_strict_reference(spark):
    import datetime
    import re

    rnd = random.Random(11)
    texts = []
    for _ in range(3000):
        y, m, d = rnd.randint(1, 9999), rnd.randint(0, 13), rnd.randint(0, 32)
        shape = rnd.random()
        if shape < 0.5:
            texts.append(f"{y:04d}-{m:02d}-{d:02d}")
        elif shape < 0.6:
            texts.append(f"{y}-{m}-{d}")
        elif shape < 0.7:
            texts.append(f" {y:04d}-{m:02d}-{d:02d}" if rnd.random() < 0.5 else f"{y:04d}-{m:02d}-{d:02d} ")
        elif shape < 0.8:
            texts.append(f"{d:02d}/{m:02d}/{y:04d}")
        else:
            texts.append(rnd.choice(["", "N/A", "TBD", "0000-00-00", None, "2024-02-29", "2023-02-29", "2024-13-01"]))

    def reference(t):
        if t is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
            return None
        try:
            return datetime.date.fromisoformat(t)
        except ValueError:
            return None

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    from procurelens.functions.dates import parse_ymd

    got = {r.i: r.d for r in df.select("i", parse_ymd("t").alias("d")).collect()}
    assert [got[i] for i in range(len(texts))] == [reference(t) for t in texts]


def test_splits_are_exact_when_rows_repeat(spark):
    rows = [(i % 3 == 0, i) for i in range(700)] + [(True, 5)] * 900 + [(None, 1)] * 11
    df = spark.createDataFrame(rows, "label boolean, a int")
    split = assign_split(df, [F.col("a")], test_share=0.3, strata=["label"])
    sizes = {(r["label"], r["split"]): r["count"] for r in split.groupBy("label", "split").count().collect()}
    for label in (True, False, None):
        n = sum(r[0] is label for r in rows)
        assert sizes[(label, "test")] == math.ceil(3 * n / 10) and sizes[(label, "train")] == n - math.ceil(3 * n / 10)
    digest = {a: hashlib.md5(f"42|{a}".encode()).hexdigest() for a in range(700)}
    test = {r["a"] for r in split.where("not label and split = 'test'").collect()}
    assert max(digest[a] for a in test) < min(digest[a] for a in range(700) if a % 3 and a not in test)


def test_quantiles_of_many_groups_stay_a_table(spark):
    rng = np.random.default_rng(3)
    groups = np.where(rng.random(60_000) < 0.3, -1, rng.integers(0, 20_000, 60_000))
    frame = pd.DataFrame({"g": groups, "v": np.round(np.exp(3 * rng.standard_normal(60_000)), 2)})
    probs = [0.0, 0.25, 0.5, 0.99, 1.0]
    found = grouped_quantiles(spark.createDataFrame(frame), "v", probs, ["g"]).toPandas().set_index("g").sort_index()
    expected = frame.groupby("g")["v"].quantile(probs).unstack()
    assert found.index.equals(expected.index)
    assert np.array(found["quantiles"].tolist()) == pytest.approx(expected.to_numpy(), rel=1e-12)


def test_area_under_the_curve_when_pairs_outnumber_an_integer(spark):
    rows = spark.range(100_000).selectExpr("cast(id % 2 as int) AS y", "cast(id % 2 as double) AS s")
    assert metrics.roc_auc(rows, "y", "s").first()["auc"] == 1.0
