"""Expected values written by hand for replies and command ids at the edge of what the decoders take. All rows are made up."""

from pyspark.sql import functions as F

from shopspark.functions import documents


def test_text_after_the_json_value_is_rejected(spark):
    texts = ['{"a":1}', ' {"a":1} \n', '{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}] x', '{"a":1}} x', '{"a":', "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    parsed = rows.where(documents.parse_json(F.col("t")).isNotNull()).select("i").collect()
    assert sorted(r.i for r in parsed) == [0, 1]


def test_net_amounts_are_rounded_once(spark):
    reply = '{"purchase_units":[{"payments":{"captures":[{"seller_receivable_breakdown":{"net_amount":{"value":"1.00495"}}}]}}]}'
    row = spark.createDataFrame([(reply,)], "r string").select(
        documents.net_total(documents.all_captures(documents.parse_reply(F.col("r"))), F.lit("USD")).alias("net")
    ).first()
    assert str(row.net) == "1.0000"
