import pytest

from loadbay.cli import COMMANDS, build_parser, execute
from tests.awkward import NOON, message_line, packed


def test_every_command_prints_help(capsys):
    parser = build_parser()
    for args in ([], *([name] for name in COMMANDS)):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
        assert "usage: loadbay" in capsys.readouterr().out


def test_drains_stream_and_reports_order_totals(spark, site):
    site.deliver(
        site.packed, [(1, NOON, None, None, None, packed(message_line(), "huffman"))]
    )
    for command in (
        ["load-packed", site.packed, site.table, "--trigger", "drain", "--no-audit"],
        ["order-totals", site.table, "--save-as", f"{site.table}_totals"],
    ):
        execute(spark, build_parser().parse_args(command))
    assert site.column("at_loss", "_totals") == [True]
