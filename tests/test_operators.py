"""Column-agnostic operators on small hand-made frames."""

from __future__ import annotations

import csv
import io
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from duoscore.functions.tokens import explode_tokens
from duoscore.operators.dedup import distinct_with_counts, first_per_key, last_per_key
from duoscore.operators.ranking import rank_by, top_k
from duoscore.plans.franchises import franchise_scores
from duoscore.plans.study import polarizing_games
from duoscore.sources.csv_records import split_record
from fixtures import listing_rows


def test_first_per_key_orders_nulls_last_and_keeps_whole_rows(spark):
    df = spark.createDataFrame(
        [("k", None, "z", 1), ("k", 2, "b", 2), ("k", 2, "a", 3), (None, 1, "n", 4), (None, 0, "m", 5)],
        "key string, o int, t string, v int",
    )
    got = sorted(map(tuple, first_per_key(df, ["key"], ["o"], ["t", "v"]).collect()), key=repr)
    # Ties on the order column are settled by the row values, and a row is never mixed.
    assert got == sorted([("k", "a", 3), (None, "m", 5)], key=repr)


def test_last_per_key_collapses_identical_redeliveries(spark):
    df = spark.createDataFrame([("a", 1, 10, "x"), ("a", 2, 11, "y"), ("a", 2, 11, "y")], "k string, t int, id int, v string")
    assert [tuple(r) for r in last_per_key(df, ["k"], ["t", "id"], ["v"]).collect()] == [("a", "y")]


def test_distinct_with_counts_matches_nan_and_null(spark):
    df = spark.createDataFrame([(float("nan"), None), (float("nan"), None), (1.0, "a")], "x double, s string")
    got = {(("NaN" if math.isnan(r.x) else r.x), r.s): r.num_copies for r in distinct_with_counts(df).collect()}
    assert got == {("NaN", None): 2, (1.0, "a"): 1}


def test_explode_tokens_positions_and_empty_tokens(spark):
    df = spark.createDataFrame([("a", "x, y,,x"), ("b", ""), ("c", None)], "id string, g string")
    got = [tuple(r) for r in explode_tokens(df, "g", "tok", position="pos", keep=["id", "g"]).collect()]
    assert got == [("a", 1, "x"), ("a", 2, " y"), ("a", 3, ""), ("a", 4, "x"), ("b", 1, "")]


def test_rankings_sort_on_the_exact_metric(spark):
    rows = [("b", 0.5), ("a", 0.5), ("e", 0.5 + 1e-12), ("c", None), ("d", float("nan"))]
    df = spark.createDataFrame(rows, "k string, m double")
    assert [r.k for r in rank_by(df, "m", "k").collect()] == ["d", "e", "a", "b", "c"]
    assert [r.k for r in top_k(df, "k", "m", 2).collect()] == ["d", "e"]


def test_polarization_ranks_titles_with_millions_of_reviews(spark):
    rows = [(f"{i}", f"{i}", 2_000_000_000 - i, 0, 1_000_000 + i) for i in range(40)]
    columns = ["link", "name", "positive_user_reviews_count", "negative_user_reviews_count", "mixed_user_reviews_count"]
    ranked = polarizing_games(listing_rows(spark, columns, rows))
    assert [r.game for r in ranked.collect()] == [f"{i}" for i in range(40)]


def test_franchises_group_titles_before_the_first_marker(spark):
    names = ["X", "X: Origins", "X Part II", "X, Part II", "X Part II: Origins", "X 2", "X Party", "x: a", " X: a", None, "Y,", "Y,, Part 1"]
    rows = [(f"{i}", n, 50 + i, float(i)) for i, n in enumerate(names)] + [("n", "X 2: a", 1, float("nan"))]
    found = {r.franchise: tuple(r)[1:] for r in franchise_scores(listing_rows(spark, ["link", "name", "metascore", "user_score"], rows)).collect()}
    assert found.pop("X") == (5, 52.0, 2.0, 4, 4.0)
    assert math.isnan(found["X 2"][2]) and math.isnan(found["X 2"][4])
    assert found.pop("X 2")[:2] == (2, 28.0)
    assert found == {n: (1, 50.0 + i, float(i), 0, 0.0) for i, n in [(6, "X Party"), (7, "x"), (8, " X")]} | {"Y,": (2, 60.5, 10.5, 1, 1.0)}


field = st.text(alphabet=st.sampled_from(list('ab ,"\n\r;é')), max_size=8)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=st.lists(st.lists(field, min_size=1, max_size=5), min_size=1, max_size=15))
def test_split_record_inverts_a_csv_writer(spark, records):
    texts = []
    for fields in records:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        texts.append(buf.getvalue())
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, r string")
    got = {r.i: list(r.f) for r in df.select("i", split_record("r").alias("f")).collect()}
    for i, fields in enumerate(records):
        # A record holding one empty field is written as '""' and reads back as one empty field.
        assert got[i] == fields, (texts[i], got[i], fields)
