import pytest

from flowtally.cli.main import build_parser, main
from flowtally.sources.tables import table_path
from tests.support import assert_rows
from tests.test_queries import QUERIES


def test_every_query_has_a_subcommand():
    parser = build_parser()
    for name, (query, _) in QUERIES.items():
        assert (
            parser.parse_args(["query", name.replace("_", "-"), "data"]).command
            is query
        )


def test_query_parses_typed_options_and_saves_results(spark, odd_tables, tmp_path):
    output_path = str(tmp_path / "series")
    main(
        [
            "query",
            "degree-sample-series",
            odd_tables,
            "--fractions",
            "0.5",
            "1",
            "--save",
            output_path,
        ]
    )
    assert_rows(
        spark.read.parquet(output_path).select("sample_size").distinct(),
        [(0.5,), (1.0,)],
    )


def test_stored_graph_can_be_queried(spark, odd_tables, tmp_path, capsys):
    nodes_path, links_path = (
        table_path(odd_tables, name) for name in ("film_nodes", "film_links")
    )
    main(["films", "load", nodes_path, links_path, "--graph", str(tmp_path)])
    main(["films", "most-connected", str(tmp_path), "--top", "1"])
    stdout = capsys.readouterr().out
    assert "rejected" in stdout and "total_connections" in stdout


def test_archive_command_supports_analyze_mode(
    spark, odd_tables, tmp_path, capsys, caplog
):
    command = ["traffic", "archive", "--output", str(tmp_path)]
    main([*command, "--analyze"])
    assert "no archive" in caplog.text
    main([*command, "--source", table_path(odd_tables, "traffic_messages")])
    main([*command, "--analyze"])
    assert "top_intersections" in capsys.readouterr().out


def test_command_exits_with_error_when_export_fails_to_load(spark, tmp_path):
    with pytest.raises(SystemExit, match="not loaded"):
        main(
            [
                "social",
                "load",
                "--broker",
                str(tmp_path),
                "--posts",
                str(tmp_path / "absent"),
            ]
        )
