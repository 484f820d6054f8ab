"""Command-line jobs over made-up headerless text inputs."""

import os

from rivulet import jobs


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text)


def lines_of(spark, folder):
    return sorted(r.value for r in spark.read.text(folder).collect())


def run(spark, argv):
    args = jobs._parser().parse_args(argv)
    args.run(spark, args)


def test_word_count_job(spark, scratch):
    write(f"{scratch}/in/a.txt", "Nora  Ben\nNora\r\nnora\n\nNora\n")
    run(spark, ["word-count", "--input", f"{scratch}/in", "--output", f"{scratch}/out"])
    assert lines_of(spark, f"{scratch}/out") == ["Ben 1", "Nora 3", "nora 1"]


def test_join_job_left_with_merge(spark, scratch):
    write(f"{scratch}/p.txt", "1,Ann\n2,Bo\n3,Cy\n")
    write(f"{scratch}/l.txt", "1,Oslo\n2,Rome\n6,Kyiv\n")
    run(spark, ["join", "--people", f"{scratch}/p.txt", "--places", f"{scratch}/l.txt",
                "--output", f"{scratch}/out", "--how", "left", "--strategy", "merge"])
    assert lines_of(spark, f"{scratch}/out") == ["1 Ann Oslo", "2 Bo Rome", "3 Cy NULL"]


def test_rolling_report_job_follows_line_order(spark, scratch):
    # made-up sale lines: date,month,category,product,profit
    write(f"{scratch}/s/1.txt", "28-02-2023,February,Garden,Rake,700\n01-03-2023,March,Toys,Kite,-4\n"
                                "27-02-2023,February,Music,Drum,55\n")
    write(f"{scratch}/s/2.txt", "02-03-2023,March,Books,Atlas,90\n")
    run(spark, ["rolling-report", "--input", f"{scratch}/s", "--output", f"{scratch}/out"])
    assert lines_of(spark, f"{scratch}/out/sum") == [
        "(February,Garden,Rake,700)", "(February,Garden,Rake,755)", "(March,Toys,Kite,-4)", "(March,Toys,Kite,86)"]
    assert lines_of(spark, f"{scratch}/out/min_by") == [
        "(February,Garden,Rake,700)", "(February,Music,Drum,55)", "(March,Toys,Kite,-4)", "(March,Toys,Kite,-4)"]
    assert "(March,Books,Atlas,90)" in lines_of(spark, f"{scratch}/out/max_by")


def test_odd_even_job(spark, scratch):
    write(f"{scratch}/n.txt", "4\n7\n-3\n0\nx\n4\n")
    run(spark, ["odd-even", "--input", f"{scratch}/n.txt", "--output", f"{scratch}/out"])
    assert lines_of(spark, f"{scratch}/out/main") == ["-3", "0", "4", "4", "7"]
    assert lines_of(spark, f"{scratch}/out/even") == ["0", "4", "4"]
    assert lines_of(spark, f"{scratch}/out/odd") == ["-3", "7"]
    assert lines_of(spark, f"{scratch}/out/quarantine") == ["5,x"]


def test_iterate_job(spark, scratch):
    run(spark, ["iterate", "--output", f"{scratch}/out", "--start", "0", "--end", "11",
                "--max-rounds", "20"])
    assert lines_of(spark, f"{scratch}/out/finished") == sorted(
        f"(10,{10 - v})" for v in range(11))
    assert lines_of(spark, f"{scratch}/out/round_limit") == ["11,31,20"]


def test_validate_keyed_job(spark, scratch, capsys):
    # made-up raw deliveries: a redelivered row, a malformed line, a CR-ended line
    rows = [(1, "7,5"), (2, "7,x"), (1, "7,5"), (3, " 42 ,-1\r")]
    spark.createDataFrame([(s, None, line) for s, line in rows],
                          "seq long, received_at timestamp, line string") \
        .write.parquet(f"{scratch}/k.parquet")
    run(spark, ["validate-keyed", "--input", f"{scratch}/k.parquet", "--output", f"{scratch}/out"])
    clean = sorted((r.seq, r.key, r.value) for r in spark.read.parquet(f"{scratch}/out/clean")
                   .collect())
    assert clean == [(1, 7, 5), (3, 42, -1)]
    assert [r.seq for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()] == [2]
    assert "redeliveries removed: 1" in capsys.readouterr().out


def test_running_average_job(spark, scratch):
    # made-up sale lines across two files; file order then line order is arrival order
    write(f"{scratch}/s/1.txt", "03-09-2024,September,Garden,Hoe,80\n,October,Music,Flute,\n")
    write(f"{scratch}/s/2.txt", "02-09-2024,September,Toys,Yo-yo,41\n09-09-2024,September,Books,Diary,2\n")
    run(spark, ["running-average", "--input", f"{scratch}/s", "--output", f"{scratch}/out"])
    assert lines_of(spark, f"{scratch}/out") == ["(September,41.0)", "(September,60.5)", "(September,80.0)"]


def test_prefix_line_count_job(spark, scratch):
    write(f"{scratch}/in/a.txt", "Nora  Ben\nNora\nnora\n Nora\nNora\r\n")
    run(spark, ["prefix-line-count", "--input", f"{scratch}/in", "--output", f"{scratch}/out"])
    assert lines_of(spark, f"{scratch}/out") == ["Nora  Ben 1", "Nora 2"]
