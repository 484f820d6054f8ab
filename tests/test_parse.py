"""Strict integer parsing, canonical text and key,value lines (made-up edge values)."""

from rivulet.functions.parse import canonical_text, key_value_pair, strict_int


def test_strict_int(spark):
    values = ["12", "+7", "-0", "007", " 1", "1 ", "1.0", "1e3", "0x1F", "１２", "",
              "2147483647", "2147483648", "-2147483648", "-2147483649", "1,000", "ten", None,
              "-", "+"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [tuple(r) for r in df.select(strict_int("v").alias("n"))
           .select("n", canonical_text("n")).collect()]
    assert got == [(12, "12"), (7, "7"), (0, "0"), (7, "7"), (None, None), (None, None),
                   (None, None), (None, None), (None, None), (None, None), (None, None),
                   (2147483647, "2147483647"), (None, None), (-2147483648, "-2147483648"),
                   (None, None), (None, None), (None, None), (None, None), (None, None),
                   (None, None)]


def test_key_value_lines(spark):
    lines = ["7,5", " 7 ,\t-3\r", "1,2,3", "1", "", "a,b", "+1,2", "1;2",
             "9223372036854775807,1", "9223372036854775808,1", "1.5,2", "# 1,2", "-0,-0"]
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    kv = key_value_pair("line")
    got = [tuple(r) for r in df.select(kv["key"], kv["value"]).collect()]
    assert got == [(7, 5), (7, -3), (None, None), (None, None), (None, None), (None, None),
                   (None, None), (None, None), (9223372036854775807, 1), (None, None),
                   (None, None), (None, None), (0, 0)]


def test_line_ends_are_no_part_of_a_number(spark):
    from rivulet.functions.parse import strict_int, strict_long
    df = spark.createDataFrame([("12\n",), ("12\r",), ("12\u2028",), ("12",)], "s string")
    assert [tuple(r) for r in df.select(strict_int("s"), strict_long("s")).collect()] == [(None, None)] * 3 + [(12, 12)]
    lines = spark.createDataFrame([("7\r,5",), ("7,5\r\r",), ("7,5\n",), ("7,5\r",)], "line string")
    assert [r[0] for r in lines.select(key_value_pair("line")["key"]).collect()] == [None, None, None, 7]


def test_delimited_fields_by_position(spark):
    from rivulet.functions.parse import delimited_fields
    # made-up comma-separated sale lines: date,month,category,product,profit
    df = spark.createDataFrame([("17-03-2021,March,Garden,Spade,230",), ("19-03-2021,March,x",),
                                ("20-03-2021,March,Toys,Puzzle,notanumber",)], "line string")
    spec = [("month", 1, "string"), ("category", 2, "string"), ("product", 3, "string"),
            ("profit", 4, "int")]
    got = [tuple(r) for r in df.select(delimited_fields("line", spec).alias("s"))
           .select("s.*").collect()]
    assert got == [("March", "Garden", "Spade", 230), ("March", "x", None, None),
                   ("March", "Toys", "Puzzle", None)]
    pipes = spark.createDataFrame([("1|a",)], "line string")
    assert pipes.select(delimited_fields("line", [("id", 0, "int")], sep="|")
                        .alias("s")).first()["s"]["id"] == 1


def test_plain_decimals(spark):
    from rivulet.functions.parse import plain_decimal
    df = spark.createDataFrame([(12.0,), (18136794.645833332,), (-3e10,), (0.00025,), (0.1,), (None,)], "x double")
    assert [r[0] for r in df.select(plain_decimal("x")).collect()] == [
        "12.0", "18136794.645833332", "-30000000000.0", "0.00025", "0.1", None]
