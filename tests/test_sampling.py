import hashlib

from citeweave.operators import sampling as S


def test_rank_follows_md5_of_seed_and_key(spark):
    keys = [f"GSE{i}" for i in range(40)] + [None, "GSE1"]
    df = spark.createDataFrame([(k,) for k in keys], "accession string")
    got = [r.accession for r in S.sample_rows(df, "accession", 5, 12).orderBy("rank").collect()]
    want = sorted({k for k in keys if k}, key=lambda k: (hashlib.md5(f"12:{k}".encode()).hexdigest(), k))[:5]
    assert got == want


def test_small_pool_is_returned_whole(spark):
    df = spark.createDataFrame([("a",), ("b",)], "k string")
    assert S.sample_rows(df, "k", 500, 1).count() == 2


def test_sample_is_stable_under_repartitioning(spark):
    df = spark.createDataFrame([(f"g{i % 3}", f"10.1/{i}") for i in range(300)], "g string, DOI string")
    a = {tuple(r) for r in S.sample_per_group(df, ["g"], "DOI", 7, 113).collect()}
    b = {tuple(r) for r in S.sample_per_group(df.repartition(13), ["g"], "DOI", 7, 113).collect()}
    assert a == b and len(a) == 21


def test_group_limit_runs_before_the_shuffle(spark):
    df = spark.createDataFrame([("g", f"k{i}") for i in range(10)], "g string, DOI string")
    plan = S.sample_per_group(df, ["g"], "DOI", 3, 1)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
