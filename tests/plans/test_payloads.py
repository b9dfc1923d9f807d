from loadbay.plans import payloads as plans
from tests import rules
from tests.support import (
    assert_rows,
    group_by,
    once,
    collect_rows,
    sha256,
    size,
    decode_message,
    filter_valid,
)

CODECS = ["plain", "five_bit", "huffman", "gzip"]


def join_to_source_rows(result, source_rows):
    """Join result rows one-to-one to source rows, using the first column as the join key."""
    rows = collect_rows(result)
    by_key = {source[0]: source for source in source_rows}
    assert sorted(row[0] for row in rows) == sorted(by_key)
    return [(row, by_key[row[0]]) for row in rows]


def test_decode_payloads(run, tables):
    result = collect_rows(run(plans.decode_payloads))
    expected = [
        (m.message_id, rules.codec(m.payload), *decode_message(m))
        for m in tables.packed_messages
    ]
    assert_rows([row[:-1] for row in result], expected)
    assert all(row.error is None if row.ok else row.error for row in result)


def test_compress_text_column(run, tables):
    for row, document in join_to_source_rows(
        run(plans.compress_text_column), tables.documents
    ):
        if document.text is None:
            assert set(row[1:]) == {None}
            continue
        sizes = row[3:]
        assert sizes[:2] == (
            size(document.text),
            len(rules.encode_five_bit(document.text)),
        )
        assert row.codec == CODECS[sizes.index(min(sizes))] == rules.codec(row.payload)
        assert len(row.payload) == min(sizes)
        assert rules.decode(row.payload) == (True, document.text)


def test_compress_five_bit(run, tables):
    payloads = [
        (line_no, text, rules.encode_five_bit(text))
        for line_no, text in tables.sales_csv_lines
    ]
    assert_rows(
        run(plans.compress_five_bit),
        [
            (line_no, payload, size(text) - len(payload))
            for line_no, text, payload in payloads
        ],
    )


def test_compress_huffman(run, tables):
    for row, document in join_to_source_rows(
        run(plans.compress_huffman), tables.documents
    ):
        if not document.text:
            assert row[1:] == (
                (None, None, None) if document.text is None else (0, 0, b"")
            )
            continue
        assert (row.symbols, row.code_bits) == rules.compute_optimal_code_size(
            document.text
        )
        assert rules.codec(row.payload) == "huffman"
        assert rules.decode_huffman(row.payload) == (
            document.text.encode(),
            row.symbols,
            row.code_bits,
        )


def test_verify_compression(run, tables):
    for row, message in join_to_source_rows(
        run(plans.verify_compression), tables.text_messages
    ):
        assert row[2:] == (
            None if message.body is None else size(message.body),
            sha256(message.body),
            True,
        )
        assert rules.decode(row.payload) == (True, message.body)
        assert size(row.payload) <= size(message.body)


def test_recompress_backlog(run, tables):
    for row, message in join_to_source_rows(
        run(plans.recompress_backlog), tables.packed_messages
    ):
        text = decode_message(message)[1]
        assert (row.old_codec, row.old_bytes) == (
            rules.codec(message.payload),
            size(message.payload),
        )
        assert (row.new_codec, row.new_bytes, row.text_sha256) == (
            rules.codec(row.payload),
            size(row.payload),
            sha256(text),
        )
        assert row.payload == message.payload or (
            text is not None and row.new_bytes < row.old_bytes
        )
        if text is not None:
            assert rules.decode(row.payload) == (True, text)
            assert row.new_bytes <= min(size(text), len(rules.encode_five_bit(text)))


def test_rescue_wrapped_payloads(run, tables):
    expected = []
    for message in once(tables.packed_messages):
        data, layers = message.payload or b"", 0
        try:
            while data.startswith((b"\xbf", b"\x1f\x8b")):
                data, layers = rules.gunzip(data.removeprefix(b"\xbf")), layers + 1
        except rules.InvalidInputError:
            continue
        is_standard_gzip = (
            layers == 1
            and rules.codec(message.payload) == "gzip"
            and rules.codec(data) == "plain"
        )
        if 1 <= layers <= 16 and not is_standard_gzip and rules.decode(data)[0]:
            expected.append(
                (message.message_id, layers, rules.codec(data), rules.decode(data)[1])
            )
    assert_rows(run(plans.rescue_wrapped_payloads), expected)


def test_publish_orders_as_messages(run, tables):
    truncated = [
        (
            line.line_no,
            line.order._replace(
                amount=int(line.order.amount), profit=int(line.order.profit)
            ),
        )
        for line in filter_valid(tables.export)
    ]
    valid_records = [
        (line_no, order)
        for line_no, order in truncated
        if None not in order and all(-(2**31) <= n < 2**31 for n in order[1:4])
    ]
    expected = []
    for order_id, records in group_by(
        sorted(valid_records), lambda record: record[1].order_id
    ).items():
        for chunk_no, start in enumerate(range(0, len(records), 500), 1):
            orders = tuple(order for _, order in records[start : start + 500])
            expected.append(
                (
                    order_id,
                    chunk_no,
                    len(orders),
                    records[start][0],
                    sum(o.amount for o in orders),
                    orders,
                )
            )

    result = [
        (row, rules.decode(row.payload)[1])
        for row in collect_rows(run(plans.publish_orders_as_messages))
    ]
    assert_rows(
        [
            (*row[:-1], tuple(map(rules.message_record, text.split("\n"))))
            for row, text in result
        ],
        expected,
    )
    assert all(len(row.payload) <= size(text) for row, text in result)


def test_codec_usage_report(run, tables):
    expected = []
    for key, messages in group_by(
        once(tables.packed_messages), lambda m: (m.publisher, rules.codec(m.payload))
    ).items():
        sizes = [
            (size(m.payload), size(decode_message(m)[1]))
            for m in messages
            if decode_message(m)[0]
        ]
        payload_bytes = sum(s[0] for s in sizes)
        text_bytes = sum(s[1] for s in sizes)
        expanded_count = sum(s[0] > s[1] for s in sizes)
        counts = len(messages), len(messages) - len(sizes)
        expected.append(
            (
                *key,
                *counts,
                payload_bytes,
                text_bytes,
                expanded_count,
                payload_bytes / text_bytes if text_bytes else None,
            )
        )
    assert_rows(run(plans.codec_usage_report), expected)


def test_approx_payload_size_quantiles(run, tables):
    decodable = [
        message
        for message in tables.packed_messages
        if decode_message(message)[1] is not None
    ]
    by_codec = group_by(decodable, lambda message: rules.codec(message.payload))
    result = collect_rows(run(plans.approx_payload_size_quantiles))
    assert_rows(
        [row[:2] for row in result],
        [(codec, pct) for codec in by_codec for pct in (50, 90, 99, 100)],
    )
    for row in result:
        sizes = zip(
            *(
                (size(m.payload), size(decode_message(m)[1]))
                for m in by_codec[row.codec]
            )
        )
        for estimate, values in zip(row[2:], map(sorted, sizes)):
            rank_tolerance = 0 if row.pct == 100 else 0.005 * len(values) + 1
            assert estimate in {
                v
                for rank, v in enumerate(values, 1)
                if abs(rank - row.pct * len(values) / 100) <= rank_tolerance
            }


def test_learn_codec_choice(run, tables):
    pairs = join_to_source_rows(
        run(plans.learn_codec_choice),
        [message for message in tables.text_messages if message.body],
    )
    for row, message in pairs:
        known_sizes = {
            "plain": size(message.body),
            "five_bit": len(rules.encode_five_bit(message.body)),
        }
        assert row.plain_bytes == known_sizes["plain"]
        assert (
            row.best_bytes
            == known_sizes.get(row.best_codec, row.best_bytes)
            <= min(known_sizes.values())
        )
        assert (
            row.predicted_bytes
            == known_sizes.get(row.predicted_codec, row.predicted_bytes)
            >= row.best_bytes
        )
    assert len({(message.body, row.held_out) for row, message in pairs}) == len(
        {message.body for _, message in pairs}
    )

    held_out = [row for row, _ in pairs if row.held_out]
    assert 0.15 * len(pairs) <= len(held_out) <= 0.25 * len(pairs)


def test_predicted_codecs_are_near_optimal(spark, large_tables):
    held_out = collect_rows(
        plans.learn_codec_choice(spark, str(large_tables.folder)).where("held_out")
    )
    assert (
        sum(row.predicted_codec == row.best_codec for row in held_out)
        >= 0.85 * len(held_out)
        >= 85
    )
    assert sum(row.predicted_bytes for row in held_out) <= 1.01 * sum(
        row.best_bytes for row in held_out
    )
