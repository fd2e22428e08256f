"""Hard negatives against plain Python over all pairs, with exact integer scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chronotrack.llm import hard_negatives as mining
from chronotrack.llm.tables import stored

COLUMNS = "vec_id long, label int, embedding array<double>, id int, rank string, score double, block int"


def table(spark, rows):
    return spark.createDataFrame([(i, label, vector, 7, "x", 1.0, 2) for i, label, vector in rows], COLUMNS)


def expected(rows, step, positives=5, negatives=3):
    held = {}
    for i, label, vector in rows:
        if None not in (i, label, vector) and all(x is not None and np.isfinite(x) for x in vector):
            row = (label, [int(np.floor(256 * x)) for x in vector])
            held[i] = min(held.get(i, row), row)
    found = set()
    for a, (label, vector) in held.items():
        if a % step:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, other)), i, held[i][0]) for i, (_, other) in held.items()
                        if i != a and len(other) == len(vector))
        for p, positive, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [s for s in scores if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:negatives]
            found |= {(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fits, 1)}
    return found


def mined(spark, rows, step):
    return [tuple(r) for r in mining.hard_negatives(table(spark, rows), f"vec_id % {step} = 0").collect()]


@pytest.mark.parametrize("blocks", [(8192, 4096), (40, 7)])
def test_equal_to_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(mining, "BLOCK_VECTORS", blocks[0])
    monkeypatch.setattr(mining, "BLOCK_ANCHORS", blocks[1])
    rng = np.random.default_rng(5)
    rows = [(i, int(rng.integers(0, 4)), [float(x) for x in rng.normal(0.2, 0.4, 8)]) for i in range(300)]
    rows += [(i + 1000, label, vector) for i, label, vector in rows[:60]]            # ties
    rows += rows[:20] + [(7, 3, [0.0] * 8), (2001, 1, [0.0] * 8)]                    # repeated rows and ids
    rows += [(None, 1, [1.0] * 8), (2002, None, [1.0] * 8), (2004, 1, None), (2006, 1, [None] + [1.0] * 7),
             (2008, 1, [float("nan")] * 8), (2010, 1, [float("inf")] * 8), (2012, 1, [0.5] * 3), (2014, 2, [0.4] * 3), (2016, 1, [0.6] * 3),
             (2018, 0, []), (2020, 0, []), (2022, 1, [])]
    found = mined(spark, rows, 2)
    assert len(found) == len(set(found)) and set(found) == expected(rows, 2)


def test_large_components_are_exact():
    rng = np.random.default_rng(6)
    anchors, others = rng.integers(-300, 300, (9, 16)), rng.integers(-300, 300, (50, 16))
    anchors[3], others[7], others[8] = 1 << 26, -(1 << 27), (1 << 24) + 1
    assert (mining.exact_products(anchors, others) == anchors @ others.T).all()
    others[9] = np.iinfo(np.int64).max
    products = mining.exact_products(anchors, others)
    assert products[3, 9] == mining.CAP and products[0, 0] == anchors[0] @ others[0]


def test_anchors_without_partners_give_no_rows(spark):
    assert mined(spark, [(0, 1, [1.0, 0.0])], 1) == []
    assert mined(spark, [(0, 1, [1.0]), (1, 1, [1.0])], 1) == []
    assert mined(spark, [], 1) == []


def test_copies_of_the_anchors_are_never_broadcast(spark, capsys):
    rows = stored(spark.createDataFrame([(i, 1, [i]) for i in range(20)], "id long, label long, vector array<long>"), "few-rows")
    anchors = rows.selectExpr("*", "array(struct(0L as low, 9L as high)) as ranges")
    blocks = rows.selectExpr("1 as length", "int(id % 5) as block", "struct(*) as row").groupBy("length", "block").agg(
        F.collect_list("row").alias("rows"))
    mining._best_in_ranges(anchors, blocks, 5, 3, True).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
