"""Cleaned tables equal keeping one row at a time, and break no declared rule."""

import random
from collections import Counter

import pytest

from shopspark.operators import cleaning
from shopspark.operators import quality as rules
from shopspark.plans import quality
from shopspark.sources.tables import Tables


def kept_one_at_a_time(spark, tables_dir):
    """Per table: how many rows go for each reason (None: they stay)."""
    tables, kept = Tables(spark, tables_dir), {}
    for name in cleaning.ORDER:
        df = getattr(tables, name)
        rows = df.withColumn("_bad", rules.breaks_a_rule(name, df)).collect()
        references = [r for r in rules.REFERENCES if r[0] == name]
        keys = [columns for table, columns in rules.KEYS if table == name]
        taken, kept[name], reasons = set(), [], Counter()
        parents = {(p, c): {r[c] for r in kept[p]} for _, _, p, c in references}
        for row in sorted(rows, key=lambda r: (r[0] is None, r[0], str(r))):
            own = {(i, *(row[c] for c in columns)) for i, columns in enumerate(keys) if None not in [row[c] for c in columns]}
            if row["_bad"]:
                reasons["bad_column"] += 1
            elif any(row[c] is not None and row[c] not in parents[p, pc] for _, c, p, pc in references):
                reasons["orphan"] += 1
            elif own & taken:
                reasons["duplicate"] += 1
            else:
                reasons["kept"] += 1
                taken |= own
                kept[name].append(row)
        yield name, len(rows), *(reasons[r] for r in ("bad_column", "orphan", "duplicate", "kept"))


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_clean_tables_equal_one_row_at_a_time(spark, data_root, data_set, tmp_path):
    spark.conf.set("shopspark.output.dir", str(tmp_path))
    try:
        found = quality.snapshot_clean(spark, f"{data_root}/{data_set}").collect()
    finally:
        spark.conf.unset("shopspark.output.dir")
    assert sorted(map(tuple, found)) == sorted(kept_one_at_a_time(spark, f"{data_root}/{data_set}"))
    (run,) = (tmp_path / "snapshot_clean").iterdir()
    for audit in (quality.column_violations, quality.key_violations, quality.fk_orphans):
        assert audit(spark, str(run / "tables")).count() == 0
    removed = sum(spark.read.parquet(str(run / "quarantine" / name)).count() for name in cleaning.ORDER)
    assert removed == sum(r.rows_in - r.kept for r in found)


def test_a_removed_row_blocks_nobody(spark):
    """Made-up rows with two keys each, many of them shared in chains."""
    rng = random.Random(6)
    rows = [(place, (f"a{rng.randint(0, 60)}", f"b{rng.randint(0, 60)}")) for place in range(200)] + [(200 + i, (f"c{i}", f"c{i + 1}")) for i in range(9)]
    taken, gone = set(), set()
    for place, keys in rows:
        if taken & set(keys):
            gone.add(place)
        else:
            taken |= set(keys)
    keyed = spark.createDataFrame([(place, key) for place, keys in rows for key in keys], "place long, key string")
    assert sorted(r.place for r in cleaning.duplicates(keyed).collect()) == sorted(gone)


def test_rows_that_share_no_key_are_not_joined_or_put_in_order(spark):
    rows = spark.createDataFrame([(1, 7, None), (2, 8, "orphan"), (3, 8, None)], "id long, user_id long, removed string")
    judged = cleaning.mark_duplicates("carts", rows)
    plan = judged._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(judged.collect()) == sorted(rows.collect()) and "Join" not in plan and "Union" not in plan
