"""Forms that must match to the last character, and sizes beyond 32 bits."""

from featurelake.functions.passenger import ID_PATTERN
from featurelake.plans.uploads import decoded


def test_id_with_a_line_feed_at_the_end_is_no_id(spark):
    rows = spark.createDataFrame([("00000001_01",), ("00000001_01\n",)], "id string")
    assert [r[0] for r in rows.select(rows.id.rlike(ID_PATTERN)).collect()] == [True, False]


def test_false_header_beyond_32_bits_is_not_decoded(spark):
    # Made-up headers: the first names more pixels than a 32-bit number holds.
    rows = [((60000, 60000, 3, bytearray(b"x")),), ((1, 1, 1, bytearray(b"x")),)]
    images = spark.createDataFrame(rows, "image struct<height:int,width:int,nChannels:int,data:binary>")
    assert [r[0] for r in images.select(decoded()).collect()] == [False, True]
