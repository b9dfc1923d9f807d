from codecs import BOM_UTF8

from loadbay.plans import files as plans
from tests import rules
from tests.support import (
    assert_rows,
    group_by,
    parse_messages,
    collect_rows,
    sha256,
    size,
    to_table_rows,
    filter_valid,
)


def get_archive_path(file):
    return file.file_path.replace("input_data", "archive", 1)


def test_job_orders_glob_archive(run, tables):
    assert_rows(
        run(plans.job_orders_glob_archive),
        to_table_rows(tables.file_lines(tables.json_files())),
    )


def test_job_orders_file_stream(run, tables):
    expected = tables.order_details + to_table_rows(
        tables.file_lines(tables.json_files())
    )
    assert_rows(run(plans.job_orders_file_stream), expected)


def test_job_orders_whole_files(run, tables):
    valid_files = [
        file
        for file in tables.json_files()
        if all(line.order for line in tables.file_lines([file]))
    ]
    assert_rows(
        run(plans.job_orders_whole_files), to_table_rows(tables.file_lines(valid_files))
    )


def test_job_object_store_sync(run, tables):
    expected = []
    for name, files in group_by(
        sorted(tables.json_files("archive|input_data")), lambda f: f[0].split("/")[1]
    ).items():
        status = (
            "replaced"
            if len(files) == 2
            else "kept" if files[0].file_path.startswith("archive") else "added"
        )
        lines = filter_valid(tables.file_lines(files[-1:]))
        expected += [
            (name, line.line_no, status, *rules.to_table_row(line.order))
            for line in lines
        ]
    assert_rows(run(plans.job_object_store_sync), expected)


def test_list_files(run, tables):
    assert_rows(
        run(plans.list_files),
        [(file.file_path, len(file.file_bytes)) for file in tables.json_files()],
    )


def test_scan_listed_files(run, tables):
    lines = tables.file_lines(
        file for file in tables.bucket_files if file.file_path.startswith("input_data/")
    )
    assert_rows(
        run(plans.scan_listed_files),
        [(line.source.file_path, line.line_no, line.text) for line in lines],
    )


def test_archive_files(run, tables):
    contents_by_path = {file.file_path: file.file_bytes for file in tables.bucket_files}
    for file in tables.json_files():
        contents_by_path[get_archive_path(file)] = contents_by_path.pop(file.file_path)
    assert_rows(
        run(plans.archive_files),
        [(path, len(data), sha256(data)) for path, data in contents_by_path.items()],
    )


def test_file_load_report(run, tables):
    paths = {file.file_path for file in tables.bucket_files}
    expected = []
    for file in tables.json_files():
        lines = tables.file_lines([file])
        invalid_line_nos = [line.line_no for line in lines if not line.order]
        stats = (
            len(file.file_bytes),
            len(lines),
            len(lines) - len(invalid_line_nos),
            len(invalid_line_nos),
            min(invalid_line_nos, default=None),
        )
        expected.append(
            (
                file.file_path,
                *stats,
                get_archive_path(file),
                get_archive_path(file) in paths,
            )
        )
    assert_rows(run(plans.file_load_report), expected)


def test_rebuild_from_archive(run, tables):
    unique_files = map(
        min,
        group_by(tables.json_files("archive"), lambda file: file.file_bytes).values(),
    )
    lines = filter_valid(tables.file_lines(unique_files))
    expected = [
        (line.source.file_path, line.line_no, *rules.to_table_row(line.order))
        for line in lines
    ]
    assert_rows(run(plans.rebuild_from_archive), expected)


def test_compact_archive(run, tables):
    result = collect_rows(run(plans.compact_archive))
    expected = []
    for day, files in group_by(
        tables.json_files("archive"), lambda file: file.modified_at.date()
    ).items():
        line_sizes = [size(line.text) for line in tables.file_lines(files)]
        expected.append(
            (
                day,
                len(files),
                sum(len(file.file_bytes) for file in files),
                len(line_sizes),
                sum(line_sizes),
            )
        )
    assert_rows([row[:-1] for row in result], expected)
    assert all(bool(row.lines) <= row.bundles <= row.files for row in result)


def test_erase_orders(run, tables):
    publisher_lines = filter_valid(
        parse_messages(
            message
            for message in tables.text_messages
            if message.publisher == "shop-000000"
        )
    )
    order_ids = {line.order.order_id for line in publisher_lines}
    erased_count = sum(row.order_id in order_ids for row in tables.order_details)
    expected = [
        ("order_table", erased_count, len(tables.order_details) - erased_count, None)
    ]
    for file in tables.json_files("input_data|archive"):
        erased_line_nos = {
            line.line_no
            for line in filter_valid(tables.file_lines([file]))
            if line.order.order_id in order_ids
        }
        lines = enumerate(
            file.file_bytes.removeprefix(BOM_UTF8).splitlines(keepends=True), 1
        )
        data = BOM_UTF8 * file.file_bytes.startswith(BOM_UTF8) + b"".join(
            line for line_no, line in lines if line_no not in erased_line_nos
        )
        expected.append(
            (
                file.file_path,
                len(erased_line_nos),
                len(rules.file_lines(file.file_path, data)),
                sha256(data),
            )
        )
    assert erased_count and any(row[1] for row in expected[1:])
    assert_rows(run(plans.erase_orders), expected)


def test_duplicate_files(run, tables):
    expected = []
    for data, copies in group_by(
        tables.bucket_files, lambda file: file.file_bytes
    ).items():
        original, *duplicates = sorted(
            copies, key=lambda file: (file.modified_at, file.file_path)
        )
        expected += [
            (duplicate.file_path, original.file_path, len(data), len(copies))
            for duplicate in duplicates
            if data
        ]
    assert_rows(run(plans.duplicate_files), expected)


def test_linked_file_groups(run, tables):
    files = tables.json_files("input_data|archive")
    groups = {file.file_path: {file.file_path} for file in files}
    for order_id, lines in group_by(
        filter_valid(tables.file_lines(files)), lambda line: line.order.order_id
    ).items():
        paths = {line.source.file_path for line in lines}
        if order_id and len(paths) > 1:
            merged = set().union(*(groups[path] for path in paths))
            groups.update(dict.fromkeys(merged, merged))
    assert_rows(
        run(plans.linked_file_groups),
        [(path, min(group), len(group)) for path, group in groups.items()],
    )
