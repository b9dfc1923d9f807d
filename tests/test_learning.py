"""Tests that the models recover known patterns from synthetic data."""

import gzip
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from loadbay.learning import codec_choice, order_lines, volume
from loadbay.learning.error_groups import group_by_cause
from loadbay.learning.evaluation import build_holdout_condition, read_report
from loadbay.operators.dead_letters import ERROR_TABLE_SCHEMA
from loadbay.sources.snapshot import SCHEMAS
from tests.awkward import NOON, file_line, message_line
from tests.support import group_by, sha256


def create_orders_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["order_details"])


@pytest.fixture(scope="module")
def orders(spark):
    rng, rows = random.Random(10), []
    for i in range(900):
        label, price, margin = rng.choice(
            [("Lamps", 60, 0.2), ("Rugs", 200, 0.3), ("Wardrobes", 900, -0.1)]
        )
        quantity = rng.randint(1, 4)
        amount = quantity * price * rng.lognormvariate(0, 0.2)
        rows.append(
            (
                f"R-{i}",
                f"{amount:.2f}",
                f"{amount * rng.gauss(margin, 0.03):.2f}",
                str(quantity),
                "Home",
                label,
            )
        )
    return create_orders_df(spark, rows)


def test_holdout_split_is_robust_to_key_skew(spark):
    skewed_df = spark.range(3000).selectExpr("greatest(id, 1000) AS key")
    for seed in range(8):
        assert (
            450
            <= skewed_df.where(
                build_holdout_condition(skewed_df, ["key"], seed=seed)
            ).count()
            <= 750
        )


def test_saved_model_predicts_missing_sub_categories(spark, orders, tmp_path):
    order_lines.learn_sub_category(orders, str(tmp_path))
    report = read_report(spark, str(tmp_path))
    assert report["accuracy"] > 0.95 > 0.5 > report["baseline_accuracy"]
    input_df = create_orders_df(
        spark,
        [
            ("1", "1800", "n/a", "2", "Home", None),
            ("2", "410", "120", "2", "unseen", None),
        ],
    )
    predictions_df = order_lines.predict_sub_category(input_df, str(tmp_path))
    assert [row.predicted for row in sorted(predictions_df.collect())] == [
        "Wardrobes",
        "Rugs",
    ]


def test_sub_category_model_handles_high_cardinality_labels(spark, tmp_path):
    samples = [
        (f"kind {i}", 10 * 1.5 ** (i % 40), 1.3 ** (i // 40)) for i in range(1200)
    ] * 8
    rows = [
        (str(i), str(price), str(price * margin), "1", "Home", label)
        for i, (label, price, margin) in enumerate(samples)
    ]
    order_lines.learn_sub_category(create_orders_df(spark, rows), str(tmp_path))
    assert read_report(spark, str(tmp_path))["accuracy"] > 0.9


def test_saved_model_predicts_missing_profits(spark, orders, tmp_path):
    order_lines.learn_profit(orders, str(tmp_path))
    report = read_report(spark, str(tmp_path))
    assert report["median_error"] < 0.3 * report["baseline_median_error"]
    input_df = create_orders_df(
        spark,
        [
            ("1", "1000", None, "1", "Home", "Wardrobes"),
            ("2", None, None, "2", "Home", "Rugs"),
        ],
    )
    estimates = [
        row.predicted_profit
        for row in sorted(order_lines.predict_profit(input_df, str(tmp_path)).collect())
    ]
    assert estimates == pytest.approx([-100, 120], rel=0.1)


def test_nothing_is_predicted_without_labels(spark, tmp_path):
    unlabeled_df = create_orders_df(spark, [("1", "10", None, "1", "Home", None)])
    for train in (order_lines.learn_profit, order_lines.learn_sub_category):
        assert train(unlabeled_df, str(tmp_path)).first()[6:] == (False, None)


def test_flags_numeric_outliers(spark, orders, tmp_path):
    outliers = {
        "hundredfold": ("6000", "12", "1"),
        "wrapped": ("-2147483000", "12", "1"),
        "defaulted": ("60", "12", "0"),
    }
    outliers |= {
        "wrapped without quantity": ("2147483000", "12", None),
        "zero profit": ("60", "0", "1"),
    }
    outliers_df = create_orders_df(
        spark, [(name, *values, "Home", "Lamps") for name, values in outliers.items()]
    )
    flagged_df = order_lines.learn_unusual(
        orders.union(outliers_df), str(tmp_path)
    ).where("unusual")
    reasons = dict(flagged_df.select("order_id", "reason").collect())
    assert reasons == {
        "hundredfold": "unit_price",
        "wrapped": "unit_price",
        "defaulted": "quantity",
        "wrapped without quantity": "unit_price",
        "zero profit": "margin",
    }


def test_saved_model_predicts_codec(spark, tmp_path):
    bodies = [
        (i, "\n".join([message_line(f'"{i}"')] * 20) if i % 2 else str(i))
        for i in range(200)
    ]
    codec_choice.learn_codec_choice(
        spark.createDataFrame(bodies, "message_id long, body string"), str(tmp_path)
    )
    assert read_report(spark, str(tmp_path))["accuracy"] == 1
    input_df = spark.createDataFrame(
        [("77",), ("\n".join([message_line()] * 30),)], "body string"
    )
    predictions_df = codec_choice.predict_codec(input_df, str(tmp_path))
    assert [row.predicted_codec for row in predictions_df.collect()] == [
        "plain",
        "gzip",
    ]


def test_volume_forecast_captures_daily_and_weekly_seasonality_without_leakage(
    spark, tmp_path
):
    def make_feed(last_week_scale):
        count_sql = f"if(id % 24 BETWEEN 8 AND 18, 40, 4) div if(id div 24 % 7 = 3, 4, 1) * if(id >= 504, {last_week_scale}, 1)"
        hours_df = spark.range(672).select(
            F.timestamp_seconds(F.col("id") * 3600).alias("publish_time"), "id"
        )
        return hours_df.selectExpr(
            "publish_time",
            f"explode(sequence(id * 1000 + 1, id * 1000 + {count_sql})) AS message_id",
        )

    surge, steady = (
        volume.backtest_volume(
            make_feed(scale), make_feed(scale), str(tmp_path)
        ).collect()
        for scale in (5, 1)
    )
    assert [row.forecast for row in sorted(surge)] == pytest.approx(
        [row.forecast for row in sorted(steady)]
    )
    report = read_report(spark, str(tmp_path))
    assert report["mean_error"] < 0.05 * report["baseline_mean_error"]
    next_week = sorted(volume.forecast_next_week(make_feed(1), make_feed(1)).collect())
    assert [row.forecast for row in next_week] == pytest.approx(
        [row.actual for row in sorted(steady)], rel=0.05
    )

    short_df = make_feed(1).where("message_id < 5000")
    assert [
        row.forecast
        for row in volume.backtest_volume(short_df, short_df, str(tmp_path)).collect()
    ] == [0] * 168


def test_groups_failures_by_cause_with_varied_or_missing_error_messages(spark):
    causes = {
        "cut off": (
            lambda n: message_line(f'"{n}"')[:40].encode(),
            ["input ended at column {}", "object open at {}"],
        ),
        "passing fault": (
            lambda n: message_line(f'"{n}"').encode(),
            ["timed out after {} s", "Table  busy ({})"],
        ),
        "wrong format": (
            lambda n: file_line(f'"{n}"').encode(),
            ["key OrderID is absent"],
        ),
        "bare gzip": (
            lambda n: gzip.compress(str(n).encode()),
            ["{} bytes are not text"],
        ),
    }
    rng = random.Random(11)
    rows = []
    cause_by_digest = {}
    for i in range(300):
        cause = rng.choice(list(causes))
        payload = causes[cause][0](i)
        template = rng.choice([*causes[cause][1], None])
        rows.append(
            (
                NOON + timedelta(seconds=i),
                "",
                payload,
                None,
                template and template.format(i),
                None,
            )
        )
        cause_by_digest[sha256(payload)] = cause
    result = group_by_cause(spark.createDataFrame(rows, ERROR_TABLE_SCHEMA)).collect()
    groups = group_by(result, lambda row: row.group_id).values()
    causes_per_group = [
        sorted({cause_by_digest[row.payload_sha256] for row in group})
        for group in groups
    ]
    assert sorted(causes_per_group) == [[cause] for cause in sorted(causes)]
