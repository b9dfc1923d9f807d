"""Reports on the message feeds: publisher activity, codec usage, schema drift and data loss."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.numbers import (
    truncate_toward_zero,
    exceeds_int32,
    has_fraction,
    ratio,
    total,
)
from loadbay.functions.payloads import payload_size
from loadbay.functions.text import count_message_lines, sha256
from loadbay.functions.times import is_late
from loadbay.operators.frames import join_summary
from loadbay.operators.json_objects import (
    index_of,
    is_number,
    literal_at,
    type_at,
    with_members,
)
from loadbay.operators.messages import (
    deduplicate_messages,
    measure,
    message_lines,
    extract_message_orders,
    is_first_delivery_row,
)
from loadbay.operators.orders import (
    FIELDS,
    MESSAGE_KEYS,
    NUMBER_FIELDS,
    parse_file_lines,
    parse_message_lines,
)
from loadbay.sources.bucket import split_stored_file_lines


def codec_usage(messages: DataFrame) -> DataFrame:
    """Return the message count, unreadable count and compression ratio per publisher and codec."""
    sizes = measure(messages).select(
        "message_id",
        "publisher",
        "codec",
        F.when(F.isnull("read_error"), payload_size("payload")).alias("payload_bytes"),
        "text_bytes",
    )
    # Deduplicate redeliveries after reducing them to sizes, to avoid shuffling payloads.
    return (
        sizes.distinct()
        .groupBy("publisher", "codec")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.isnull("payload_bytes")).alias("broken"),
            total("payload_bytes").alias("payload_bytes"),
            total("text_bytes").alias("text_bytes"),
            F.count_if(F.col("payload_bytes") > F.col("text_bytes")).alias("grew"),
        )
        .withColumn("ratio", ratio(F.col("payload_bytes"), F.col("text_bytes")))
    )


def publisher_scorecard(messages: DataFrame) -> DataFrame:
    """Count each publisher's compressed deliveries, distinct, late and unreadable messages, and valid and invalid lines."""
    lines = parse_message_lines(
        message_lines(messages.drop("attributes"), keep_lineless=True)
    )
    # Redeliveries are identical, so divide the line counts by the delivery count. This avoids shuffling payloads.
    per_message = lines.groupBy(
        "message_id",
        "publisher",
        is_late("sent_at", "publish_time").alias("is_late"),
        F.isnotnull("read_error").alias("is_broken"),
    ).agg(
        F.count_if(is_first_delivery_row()).alias("deliveries"),
        F.count("line_no").alias("all_lines"),
        F.count("order_id").alias("orders"),
    )
    return per_message.groupBy("publisher").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("messages"),
        F.count_if("is_late").alias("late"),
        F.count_if("is_broken").alias("broken"),
        F.sum(F.expr("orders div deliveries")).alias("valid_lines"),
        F.sum(F.expr("(all_lines - orders) div deliveries")).alias("invalid_lines"),
    )


def field_drift(messages: DataFrame) -> DataFrame:
    """Profile each top-level key and JSON type: line and publisher counts, first and last seen, and if the key is known."""
    objects = with_members(message_lines(deduplicate_messages(messages)))
    members = objects.withColumn("field_name", F.explode(F.array_distinct("keys")))
    per_publisher = members.groupBy(
        "field_name",
        type_at(index_of(F.col("field_name"))).alias("json_type"),
        "publisher",
    ).agg(
        F.count("*").alias("lines"),
        F.min("publish_time").alias("first_seen"),
        F.max("publish_time").alias("last_seen"),
    )
    return (
        per_publisher.groupBy("field_name", "json_type")
        .agg(
            F.sum("lines").alias("lines"),
            F.count("publisher").alias("publishers"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("known", F.col("field_name").isin(*MESSAGE_KEYS))
    )


def silent_losses(messages: DataFrame) -> DataFrame:
    """Report silent data loss in the message loader: truncated fractions, integer overflow and trailing text."""
    # Prefilter: data loss requires a decimal point, an exponent, ten consecutive digits or text after a closing brace.
    candidate_lines = message_lines(messages).where(
        F.col("line_text").rlike(r"[0-9][.eE]|[0-9]{10}|\}[ \t\r]*+[^ \t\r]")
    )
    records = with_members(parse_message_lines(candidate_lines).where("error IS NULL"))

    def build_numeric_check(name: str, key: str) -> Column:
        raw_literal = literal_at(index_of(key))
        return F.struct(
            F.lit(key).alias("field_name"),
            raw_literal.alias("literal"),
            F.col(name).alias("loaded"),
        )

    checks = [
        build_numeric_check(name, key)
        for name, key in zip(FIELDS, MESSAGE_KEYS)
        if name in NUMBER_FIELDS
    ]
    checks.append(
        F.expr("struct('trailing' AS field_name, NULL AS literal, NULL AS loaded)")
    )
    literal = F.col("literal")
    loss_type = (
        F.when(literal.isNull() & F.col("has_trailing_text"), "trailing")
        .when(is_number(literal) & exceeds_int32(literal), "wrapped")
        .when(is_number(literal) & has_fraction(literal), "cut")
    )
    return (
        records.select(
            "message_id", "line_no", "has_trailing_text", F.inline(F.array(*checks))
        )
        .withColumns({"loss": loss_type, "written": literal.try_cast("double")})
        .where("loss IS NOT NULL")
        .select("message_id", "line_no", "field_name", "loss", "written", "loaded")
        .distinct()
    )


def sample_lines(
    messages: DataFrame, *, per_publisher: int = 20, seed: int = 0
) -> DataFrame:
    """Sample each publisher's lines uniformly without replacement by taking the lowest seeded hashes.

    Spark applies the top-N limit within each task before shuffling by publisher.
    """
    messages = messages.select("message_id", "publisher", "body")
    lines = message_lines(deduplicate_messages(messages))
    sample_hash = F.xxhash64(F.lit(seed), "message_id", "line_no")
    sample_window = Window.partitionBy("publisher").orderBy(
        sample_hash, "message_id", "line_no"
    )
    sampled = lines.withColumn("slot", F.row_number().over(sample_window)).where(
        F.col("slot") <= per_publisher
    )
    line_counts = messages.select(
        "message_id", "publisher", count_message_lines(F.col("body")).alias("lines")
    ).distinct()
    populations = line_counts.groupBy("publisher").agg(
        F.sum("lines").alias("population")
    )
    return join_summary(sampled, populations, ["publisher"]).select(
        "publisher", "slot", "population", "message_id", "line_no", "line_text"
    )


def reconcile_feeds(files: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile the file feed with a message feed per order, on row counts and amounts truncated to integers.

    Byte-identical files and redeliveries are deduplicated after being reduced to counts and amounts, to avoid
    shuffling file contents or message bodies.
    """
    records = parse_file_lines(
        split_stored_file_lines(files.withColumn("digest", sha256("file_bytes")))
    )
    per_file = records.groupBy("digest", "file_path", "order_id").agg(
        F.count("*").alias("file_rows"),
        F.sum(truncate_toward_zero(F.col("amount"))).alias("file_amount"),
    )
    dedup_aggs = (F.max(name).alias(name) for name in ("file_rows", "file_amount"))
    from_files = per_file.groupBy("digest", "order_id").agg(*dedup_aggs)
    message_orders = (
        extract_message_orders(messages)
        .select("message_id", "line_no", "order_id", "amount")
        .distinct()
    )
    from_messages = message_orders.selectExpr(
        "order_id", "1L AS message_rows", "amount AS message_amount"
    )
    status = (
        F.when(F.col("message_rows") == 0, "only_files")
        .when(F.col("file_rows") == 0, "only_messages")
        .when(
            F.expr("file_rows = message_rows AND file_amount = message_amount"), "match"
        )
        .otherwise("differs")
    )
    return (
        from_files.unionByName(from_messages, allowMissingColumns=True)
        .where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            total("file_rows").alias("file_rows"),
            total("message_rows").alias("message_rows"),
            F.sum("file_amount").alias("file_amount"),
            F.sum("message_amount").alias("message_amount"),
        )
        .withColumn("status", status)
    )
