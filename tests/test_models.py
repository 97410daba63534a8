"""Tests that the models are accurate on held-out data and free of target leakage."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotledger import schema
from lotledger.models import (
    appraisal,
    delisting,
    price_cuts,
    queries,
    recommendations,
    segments,
)
from lotledger.schema import ASSET_KEY, SNAPSHOT_SCHEMA
from lotledger.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    asset,
    make_dataframe,
    make_listing,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def large(spark, data_root):
    return Tables(spark, str(data_root / "sf0.1"))


def roc_area(labels, probabilities):
    num_positives = labels.sum()
    return (
        probabilities.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    ) / (num_positives * (len(labels) - num_positives))


def assert_valid_probabilities(result, label_col, probability_col, least_area):
    predictions = result.predictions.toPandas()
    assert predictions[probability_col].between(0, 1).all()
    labelled = predictions.dropna(subset=label_col).astype({label_col: bool})
    auc = roc_area(labelled[label_col], labelled[probability_col])
    assert auc >= least_area
    assert abs(labelled[probability_col].mean() - labelled[label_col].mean()) <= 0.07
    assert result.quality.first() == pytest.approx(
        (
            len(labelled),
            auc,
            labelled[label_col].mean(),
            labelled[probability_col].mean(),
        )
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_appraisal_model_outperforms_median_baseline(spark, data_root, scale):
    snapshot = Tables(spark, str(data_root / scale)).latest()
    result = appraisal.estimate_appraisals(snapshot)
    predictions = result.predictions.toPandas()
    assert len(predictions) == snapshot.count()
    assert np.isfinite(np.log(predictions.estimated_value)).all()
    labelled = predictions[predictions.valor_avaliacao > 0]
    model_error = (
        np.log(labelled.estimated_value / labelled.valor_avaliacao).abs().mean()
    )
    baseline_error = (
        np.log(labelled.valor_avaliacao.median() / labelled.valor_avaliacao)
        .abs()
        .mean()
    )
    assert model_error <= 0.7 * baseline_error
    assert result.quality.first() == pytest.approx(
        (len(labelled), model_error, baseline_error)
    )


def test_appraisal_estimate_has_no_target_leakage(spark, messy_dir):
    snapshot = Tables(spark, messy_dir).latest()
    is_test_asset = (
        F.col(ASSET_KEY) == snapshot.where("valor_avaliacao > 0").first()[ASSET_KEY]
    )
    perturbed_df = snapshot.withColumn(
        "valor_avaliacao",
        F.when(is_test_asset, 1e9).otherwise(F.col("valor_avaliacao")),
    )
    before, after = (
        appraisal.estimate_appraisals(df).predictions for df in (snapshot, perturbed_df)
    )
    assert all(0 < row.estimated_value < math.inf for row in before.collect())
    assert_same_rows(
        *(
            collect_sorted_tuples(df.where(is_test_asset), "estimated_value")
            for df in (before, after)
        )
    )


@pytest.mark.parametrize(
    ("examples", "estimate"), [(9, None), (12, pytest.approx(5.0))]
)
def test_appraisals_from_few_identical_examples(spark, examples, estimate):
    rows = [
        make_listing(str(index), valor_avaliacao=5.0) for index in range(examples)
    ] + [make_listing("unseen", uf="AC")]
    estimates = appraisal.estimate_appraisals(
        make_dataframe(spark, SNAPSHOT_SCHEMA, rows)
    ).predictions
    assert [row.estimated_value for row in estimates.collect()] == [estimate] * len(
        rows
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_price_drop_accuracy(spark, data_root, scale):
    result = price_cuts.predict_price_drops(
        Tables(spark, str(data_root / scale)).history
    )
    assert_valid_probabilities(result, "dropped", "drop_chance", least_area=0.8)


def test_all_folds_are_populated_when_asset_ids_hash_to_one_bucket(spark):
    df = make_dataframe(
        spark,
        SNAPSHOT_SCHEMA,
        [make_listing(str(index), valor_avaliacao=100.0) for index in range(200)],
    )
    same_bucket_df = df.where(
        F.pmod(F.xxhash64(ASSET_KEY), F.lit(appraisal.NUM_FOLDS)) == 0
    ).limit(12)
    estimates = collect_sorted_tuples(
        appraisal.estimate_appraisals(same_bucket_df).predictions, "estimated_value"
    )
    assert estimates == [(pytest.approx(100.0),)] * 12


def test_price_drop_labels_match_reference_sql(spark, data_dir):
    _, expected = run_sql(
        data_dir,
        """SELECT numero_imovel, observed_at, CASE WHEN max(observed_date) OVER () - observed_date >= 30
            THEN coalesce(lead(preco) OVER w < preco AND lead(observed_date) OVER w <= observed_date + 30, false) END
        FROM price_history WINDOW w AS (PARTITION BY numero_imovel ORDER BY observed_at)
        QUALIFY preco > 0 AND max(observed_date) OVER () - observed_date < 120""",
    )
    assert_same_rows(
        queries.price_drop_model(spark, data_dir).drop("drop_chance").collect(),
        expected,
    )


def test_price_drop_probabilities_ignore_future_data(spark, sample_dir):
    history = Tables(spark, sample_dir).history
    cutoff = history.agg(F.max("observed_date")).first()[0] - timedelta(days=100)
    perturbed_df = history.withColumn(
        "preco", F.when(F.col("observed_date") > cutoff, 1.0).otherwise(F.col("preco"))
    )
    before, after = (
        price_cuts.predict_price_drops(df).predictions.where(
            F.col("observed_at").cast("date") <= cutoff
        )
        for df in (history, perturbed_df)
    )
    assert_same_rows(before.drop("dropped").collect(), after.drop("dropped").collect())


def test_delisting_accuracy(large):
    result = delisting.predict_delistings(large.assets, large.history)
    assert_valid_probabilities(result, "delisted", "delisting_chance", least_area=0.56)


def test_delisting_labels_match_reference_sql(spark, data_dir):
    _, expected = run_sql(
        data_dir,
        """SELECT numero_imovel, max(last_seen) OVER () - 60 AS cutoff, last_seen < max(last_seen) OVER ()
        FROM asset_meta QUALIFY cutoff BETWEEN first_seen AND last_seen""",
    )
    assert_same_rows(
        queries.delisting_risk_model(spark, data_dir)
        .drop("delisting_chance")
        .collect(),
        expected,
    )


def test_delisting_probabilities_ignore_data_after_cutoff(spark, sample_dir):
    catalog = Tables(spark, sample_dir)
    end_date = catalog.assets.agg(F.max("last_seen")).first()[0]
    cutoff = end_date - timedelta(days=delisting.HORIZON_DAYS)
    masked_last_seen = F.when(
        F.col("last_seen") < cutoff, F.col("last_seen")
    ).otherwise(end_date)
    masked_assets = catalog.assets.withColumn("last_seen", masked_last_seen)
    masked_result = delisting.predict_delistings(
        masked_assets, catalog.history.where(F.col("observed_date") <= cutoff)
    )
    full_result = delisting.predict_delistings(catalog.assets, catalog.history)
    assert_same_rows(
        masked_result.predictions.drop("delisted").collect(),
        full_result.predictions.drop("delisted").collect(),
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_converged(spark, data_root, scale):
    snapshot = Tables(spark, str(data_root / scale)).latest(*schema.NUMERIC_COLUMNS)
    valid_listings = (
        snapshot.toPandas().query("preco > 0 and valor_avaliacao > 0").dropna()
    )
    segmented = valid_listings.merge(
        segments.segment_listings(snapshot).toPandas(),
        on=ASSET_KEY,
        how="outer",
        validate="1:1",
    )
    features = np.column_stack(
        [np.log(segmented.preco), np.log(segmented.valor_avaliacao), segmented.desconto]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    cluster_ids = segmented.segment_no.to_numpy() - 1
    assert set(cluster_ids) == set(range(8))
    distances = np.linalg.norm(
        features[:, None]
        - [features[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(8)],
        axis=2,
    )
    assert np.allclose(
        distances[np.arange(len(cluster_ids)), cluster_ids], segmented.centre_distance
    )
    assert (np.bincount(cluster_ids)[cluster_ids] == segmented.segment_size).all()
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert (segmented.centre_distance**2).sum() <= 0.35 * (features**2).sum()


def test_identical_listings_form_one_segment(spark):
    rows = [
        make_listing(asset_id, preco=0.1, valor_avaliacao=0.3, desconto=0.7)
        for asset_id in "abc"
    ]
    assert collect_sorted_tuples(
        segments.segment_listings(make_dataframe(spark, SNAPSHOT_SCHEMA, rows))
    ) == [(asset_id, 1, 3, 0.0) for asset_id in "abc"]


def test_recommendations_match_brute_force_search(spark):
    rng = np.random.default_rng(0)
    features_by_asset = {
        f"{index:03d}": {
            "kind": str(rng.choice(["Casa"] * 30 + ["Loja"] * 10 + ["Galpão"])),
            **{
                column: str(rng.choice(list("AAABC")))
                for column in ("uf", "cidade", "bairro")
            },
            "point": (
                rng.uniform(11, 13),
                math.log(rng.integers(30, 200)),
                0.2 * rng.integers(1, 4),
            ),
        }
        for index in range(200)
    }

    def build_listing(asset_id):
        features = features_by_asset[asset_id]
        description = f"{features['kind']}, {math.exp(features['point'][1]):.0f} m², {features['point'][2] / 0.2:.0f} quartos"
        return make_listing(
            asset_id,
            descricao=description,
            preco=math.exp(features["point"][0]),
            **features,
        )

    def compute_distance(left, right):
        scopes = recommendations.SCOPES.values()
        penalties = (
            penalty
            for columns, penalty in scopes
            if all(left[column] == right[column] for column in columns)
        )
        return min(penalties) + math.dist(left["point"], right["point"])

    delisted_ids = list(features_by_asset)[:20]
    listed_ids = list(features_by_asset)[20:]
    query_ids = list(features_by_asset)[:50]
    result = recommendations.find_similar_listings(
        make_dataframe(
            spark,
            schema.LOOKUPS_SCHEMA,
            [
                {ASSET_KEY: asset_id}
                for asset_id in [*query_ids, *query_ids, None, "unknown"]
            ],
        ),
        make_dataframe(spark, SNAPSHOT_SCHEMA, map(build_listing, listed_ids)),
        make_dataframe(
            spark,
            schema.ASSETS_SCHEMA,
            [asset(asset_id) | build_listing(asset_id) for asset_id in delisted_ids],
        ),
        make_dataframe(spark, schema.HISTORY_SCHEMA, map(build_listing, delisted_ids)),
    )
    expected = []
    for asset_id in query_ids:
        ranking = sorted(
            (
                compute_distance(
                    features_by_asset[asset_id], features_by_asset[candidate_id]
                ),
                candidate_id,
            )
            for candidate_id in listed_ids
            if candidate_id != asset_id
        )
        expected += [
            (asset_id, rank, candidate_id, math.exp(-distance))
            for rank, (distance, candidate_id) in enumerate(ranking[:5], 1)
        ]
    assert_same_rows(
        collect_sorted_tuples(
            result, ASSET_KEY, "suggestion_rank", "suggested_imovel", "similarity"
        ),
        expected,
    )


def test_each_known_lookup_asset_gets_five_distinct_recommendations(spark, data_dir):
    _, known_lookup_assets = run_sql(
        data_dir,
        """SELECT numero_imovel FROM asset_lookups INTERSECT (
            SELECT numero_imovel FROM asset_meta
            UNION SELECT numero_imovel FROM listing_snapshots QUALIFY observed_at = max(observed_at) OVER ())""",
    )
    suggestions = queries.similar_listings(spark, data_dir).where(
        F.col(ASSET_KEY) != F.col("suggested_imovel")
    )
    counts = suggestions.groupBy(ASSET_KEY).agg(F.count_distinct("suggested_imovel"))
    assert_same_rows(
        counts.collect(), [(asset_id, 5) for (asset_id,) in known_lookup_assets]
    )
