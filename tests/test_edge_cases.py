"""Hand-made edge cases worked out from the rules each operator follows."""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from marquee.functions.columns import is_one_json_value, known_main_country, main_country, roi
from marquee.operators import evaluation as E
from marquee.operators import features as X
from marquee.operators import profile as A
from marquee.sources.catalog import read_table
from tests.conftest import sf_dir

T0 = dt.datetime(2024, 1, 1)


def _payloads(spark, bodies):
    schema = read_table(spark, sf_dir("0.01"), "movie_payloads").schema
    rows = [(i, 1, i, T0 + dt.timedelta(hours=i), T0, 200, json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schema)


def test_main_country_cases(spark):
    texts = [None, "[]", "{bad", "[{}]", '[{"name":"Peru"}] x', '[{"name":"Peru"}] []', '[{"name":"Peru"}]', ' [{"name":"Peru"}]\n']
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    assert [r[0] for r in df.select(main_country("c")).collect()] == ["Unknown"] * 6 + ["Peru"] * 2


def test_roi_population_rules(spark):
    df = spark.createDataFrame([(0, 5), (10, 27715561), (100000, 0), (100000, 300000)], "budget long, revenue long")
    got = [r[0] for r in df.select(roi()).collect()]
    assert got[0] is None and got[2] == -1.0 and got[3] == 2.0
    from marquee.functions.columns import is_profitable
    flags = df.select(roi().alias("roi")).select(is_profitable("roi", 2.0, False).alias("a"),
                                                  is_profitable("roi", 2.0, True).alias("b")).collect()
    assert (flags[3]["a"], flags[3]["b"]) == (0, 1)


def test_keyword_delta_counts_films_with_roi_on_both_sides(spark):
    films = spark.createDataFrame([(1, 4.0), (2, 0.0)], "id long, roi double")
    fk = spark.createDataFrame([(1, "k"), (3, "k")], "movie_id long, keyword string")
    row = A.keyword_target_delta(fk, films, min_movies=1).first()
    assert (row["mean_with"], row["mean_without"], row["delta"]) == (4.0, 0.0, 4.0)


def test_runtime_and_budget_categories(spark):
    df = spark.createDataFrame([(1, 0, 1), (2, 90, 1000000), (3, 91, 1000001), (4, 151, 60000000)],
                               "id long, runtime int, budget long")
    got = {r["id"]: (r["runtime_category"], r["budget_category"]) for r in X.cut_categories(df).collect()}
    assert got == {1: (None, "low"), 2: ("short", "low"), 3: ("medium", "medium"), 4: ("very_long", "very_high")}


def test_runtime_windows_edges(spark):
    state = X.FeatureState(runtime_max=105)
    df = spark.createDataFrame([(1, 104), (2, 105)], "id long, runtime int")
    rows = X.long_features(df, state.runtime_windows(), "int").filter("value = 1").collect()
    assert {(r["id"], r["feature"]) for r in rows} == {(1, "runtime_75_105"), (2, "runtime_105_135")}


def test_standardize_uses_population_std(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 3.0)], "id long, x double")
    assert sorted(r["z"] for r in X.standardize(df, ["x"]).collect()) == [-1.0, 1.0]


def test_published_confusion_matrix(spark):
    rows = ([("test", 1, 1)] * 135 + [("test", 0, 1)] * 75 + [("test", 1, 0)] * 142 + [("test", 0, 0)] * 291)
    m = E.classification_metrics(spark.createDataFrame(rows, "split string, y int, p int")).first()
    assert math.isclose(m["accuracy"], 0.6625, abs_tol=5e-5)
    assert math.isclose(m["precision"], 0.6429, abs_tol=5e-5)
    assert math.isclose(m["recall"], 0.4874, abs_tol=5e-5)
    assert math.isclose(m["f1"], 0.5544, abs_tol=5e-5)
    assert math.isclose(m["specificity"], 0.7951, abs_tol=5e-5)
    assert math.isclose(m["npv"], 0.6721, abs_tol=5e-5)


def test_describe_quartile_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    assert A.describe_numeric(df, ["x"]).first()["q25"] == 1.75


def test_financials_band(spark):
    from marquee.operators.models import financials
    df = spark.createDataFrame([(1, 100, -0.5)], "id long, budget long, prediction double")
    r = financials(df).first()
    assert (r["predicted_revenue"], r["profit"]) == (50.0, -50.0)
    assert math.isclose(r["roi_low"], -0.6) and math.isclose(r["roi_high"], -0.4)


def test_import_report_is_one_json_document_with_iso_times(spark, tmp_path):
    from marquee.plans import ingest as plan
    out = str(tmp_path / "report")
    summary = plan.import_summary_report(spark, sf_dir("0.01"), out_dir=out).first()
    texts = [p.read_text() for p in (tmp_path / "report").glob("part-*")]
    doc = json.loads("".join(texts))
    assert doc["summary"]["total_imports"] == summary["total_imports"]
    assert len(doc["recent_imports"]) == min(10, summary["total_imports"])
    for run in doc["recent_imports"]:
        if run["started_at"] is not None:
            dt.datetime.fromisoformat(run["started_at"])


def test_typed_snapshot_parses_lists_and_counts_errors(spark, tmp_path):
    from marquee.plans import ingest as plan
    from tests.conftest import duck_for
    folder = sf_dir("0.01")
    out = plan.typed_catalogue_snapshot(spark, folder, out_dir=str(tmp_path / "typed"))
    rows = {r["id"]: r for r in out.collect()}
    con = duck_for(folder)
    bad = con.execute("""SELECT id, (production_countries IS NOT NULL AND NOT json_valid(production_countries))::INT
                                 + (production_companies IS NOT NULL AND NOT json_valid(production_companies))::INT
                                 + (spoken_languages IS NOT NULL AND NOT json_valid(spoken_languages))::INT,
                                 production_countries FROM movies""").fetchall()
    for mid, errors, countries in bad:
        assert rows[mid]["parse_errors"] == errors
        if countries == "[]":
            assert rows[mid]["countries"] == []
        if countries is None:
            assert rows[mid]["countries"] is None


def test_text_that_closes_the_bracket_itself_is_no_json_value(spark):
    texts = {'{"id": 7, "title": "a"}]': False, '[{"name": "Peru"}]]': False, '{"id": 7}, 5]': False, '{"id": 7} x': False,
             '[{"name": "Peru"}] x': False, "": False, None: False, '{"id": 7}': True, ' [{"name": "Peru"}] ': True}
    df = spark.createDataFrame([(t,) for t in texts], "body string")
    assert {r[0]: r[1] for r in df.select("body", is_one_json_value("body")).collect()} == texts
    assert [r[0] for r in df.filter(known_main_country("body").isNotNull()).select("body").collect()] == [' [{"name": "Peru"}] ']
    assert df.filter(known_main_country(F.lit('{"name": "Peru"}')).isNotNull()).count() == 0
