"""The parallel running scan equals a plain sequential loop (random cases)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rivulet.operators import rolling as R

row = st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-3, 3)),
                st.sampled_from(["x", "y", None]))


def expected(rows):
    out, acc = {}, {}
    for seq, (k, v, lab) in enumerate(rows):
        a = acc.setdefault(k, {"sum": None, "min": None, "first": lab, "arg": None, "n": 0})
        a["n"] += 1
        if v is not None:
            a["sum"] = v if a["sum"] is None else a["sum"] + v
            a["min"] = v if a["min"] is None else min(a["min"], v)
            if a["arg"] is None or v > a["arg"][0]:
                a["arg"] = (v, seq, lab)
        out[seq] = (a["sum"], a["min"], a["first"], a["arg"][1] if a["arg"] else None, a["n"])
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=40), st.integers(1, 9))
def test_running_scan_matches_a_loop(spark, rows, width):
    df = spark.createDataFrame([(i, k, v, lab) for i, (k, v, lab) in enumerate(rows)],
                               "seq long, k string, v int, lab string")
    r = R.running(df, "k", "seq", [R.Sum("s", "v"), R.Min("m", "v"), R.First("f", "lab"),
                                   R.MaxBy("w", "v", "lab"), R.Count("n")], bucket_width=width)
    got = {x.seq: (x.s, x.m, x.f.lab, x.w.order if x.w else None, x.n) for x in r.collect()}
    assert got == expected(rows)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.integers(-30, 25)), min_size=1, max_size=25),
       st.integers(1, 40))
def test_iteration_matches_a_loop(spark, values, limit):
    from rivulet.plans import seeds as SD

    def loop(v):
        steps = 0
        for _ in range(limit):
            if v != 10:
                v, steps = v + 1, steps + 1
            if v == 10:
                return v, steps, True
        return v, steps, False

    df = spark.createDataFrame(list(enumerate(values)), "seed_id long, value long")
    got = {r.seed_id: (r.value, r.steps, r.finished)
           for r in SD.iterate_seeds(df, max_rounds=limit).collect()}
    assert got == {i: loop(v) for i, v in enumerate(values) if v is not None}
