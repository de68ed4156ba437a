import gzip
import math
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from flowtally.degrees import (
    counts,
    edge_lines,
    jobs,
    live,
    queries,
    sampling,
    statistics,
)
from flowtally.monitoring.runs import build_optimization_report, build_scaling_report
from flowtally.plans.settings import settings
from flowtally.sources.tables import EDGES_SCHEMA, read_table
from tests.brute_force import components_of, build_adjacency
from tests.support import (
    add_parquet_file,
    assert_rows,
    get_test_data_dir,
    delete_last_commit,
    create_dataframe,
    rows,
)

DIRTY_EDGE_LINES = [
    "# from\tto",
    "1\t2",
    "3\t2",
    "5",
    "7\t8\t9",
    "x\t2",
    "4\t",
    " 6\t2",
]


def load_complete_edges(spark, data_dir):
    return rows(
        counts.filter_complete_edges(read_table(spark, data_dir, "graph_edges"))
    )


def is_plausible(count, expectation):
    return abs(count - expectation) <= 6 * math.sqrt(expectation) + 10


@pytest.fixture
def edge_files(tmp_path):
    contents = {
        "untidy.txt": "\n".join(DIRTY_EDGE_LINES).encode(),
        "packed.csv.gz": gzip.compress(b"1,5\r\n2,5\r\n3,05\r\n"),
        "prose.txt": b"no edges at all\n",
        # Intentionally corrupt: plain text with a .gz extension.
        "damaged.txt.gz": b"1\t2\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    return [str(tmp_path / name) for name in ["absent.txt", *contents]]


def test_analysis_logs_invalid_files_and_saves_valid_results(
    spark, edge_files, tmp_path, caplog
):
    output_dir = tmp_path / "results"
    summary = jobs.analyse_edge_files(spark, edge_files, str(output_dir))
    assert_rows(
        summary, [("untidy", 3, 2, 1, 2, 1.5, 1, 2), ("packed", 3, 1, 3, 3, 3.0, 3, 3)]
    )
    for message in (
        "absent.txt is missing",
        "damaged is unreadable",
        "prose: no edges",
    ):
        assert message in caplog.text

    (distribution_file,) = output_dir.glob("distributions/dataset=untidy/*.csv")
    assert distribution_file.read_text().split() == [
        "in_degree,node_count",
        "1,1",
        "2,1",
    ]
    saved_summary = spark.read.csv(
        str(output_dir / "summary"), summary.schema, header=True
    )
    assert_rows(saved_summary, rows(summary))


@pytest.mark.parametrize("layout", ["{}.txt.gz", "all/dataset={}/part-0.txt.gz"])
def test_corrupt_file_does_not_affect_other_datasets(spark, tmp_path, caplog, layout):
    valid_gzip = gzip.compress(
        "".join(f"{n}\t{n % 2}\n" for n in range(20_000)).encode()
    )
    # Intentionally corrupt: one file is truncated and another is not gzip data.
    for name, content in {
        "a": b"1\t2\n",
        "b": valid_gzip,
        "c": valid_gzip[: len(valid_gzip) // 2],
    }.items():
        (tmp_path / "in" / layout.format(name)).parent.mkdir(
            parents=True, exist_ok=True
        )
        (tmp_path / "in" / layout.format(name)).write_bytes(content)
    paths = sorted(map(str, (tmp_path / "in").iterdir()))
    summary = jobs.analyse_edge_files(spark, paths, str(tmp_path / "results"))
    assert_rows(summary.select("dataset", "total_edges"), [("b", 20_000)])
    assert "a is unreadable" in caplog.text and "c is unreadable" in caplog.text
    edges = jobs.load_edge_files(spark, paths, str(tmp_path / "tables"))
    assert_rows(edges.groupBy("dataset").count(), [("b", 20_000)])


def test_load_numbers_all_lines_and_logs_delimiters(
    spark, edge_files, tmp_path, caplog
):
    caplog.set_level("INFO", "flowtally")
    edges = jobs.load_edge_files(spark, edge_files, str(tmp_path / "results"))
    expected_tab_rows = [
        (1, "untidy", "tab", 1, 2),
        (2, "untidy", "tab", 3, 2),
        (4, "untidy", "tab", 7, 8),
    ]
    assert_rows(
        edges,
        expected_tab_rows
        + [(len(DIRTY_EDGE_LINES) + n, "packed", "comma", n + 1, 5) for n in range(3)],
    )
    assert (
        "packed: delimiter is comma" in caplog.text
        and "prose: no delimiter" in caplog.text
    )
    assert queries.in_degree(spark, str(tmp_path / "results")).count() == 3


def test_tab_summary_reads_only_tab_delimited_edges(spark, edge_files):
    assert_rows(jobs.summarise_tab_files(spark, edge_files), [("untidy", 3, 2, 2, 1.5)])
    assert_rows(jobs.summarise_tab_files(spark, edge_files[:1]), [])


def test_token_degrees_round_trip_through_partitioned_output(
    spark, edge_files, tmp_path
):
    tokens = ["NULL", '"', '"a"', "\\", "#", "007", "7", "nœud", "a,b"]
    (tmp_path / "words.txt").write_text("".join(f"x {token}\n" for token in tokens))
    output_dir = str(tmp_path / "degrees")
    jobs.count_token_degrees(spark, edge_files[1:2], output_dir)
    degrees = jobs.count_token_degrees(spark, [str(tmp_path / "words.txt")], output_dir)
    assert_rows(
        degrees, [("untidy", "2", 4)] + [("words", token, 1) for token in tokens]
    )
    assert [
        part.read_text() for part in Path(output_dir).glob("dataset=untidy/part*")
    ] == ["2\t4\n"]
    assert_rows(
        jobs.degree_frequencies(spark, output_dir), [("untidy", 4, 1), ("words", 1, 9)]
    )


def test_tuning_detects_delimiter_per_file(spark, edge_files):
    runs = jobs.tune_edge_files(spark, edge_files, partitions=4)
    configs = ("baseline", "caching", "repartitioning")
    assert_rows(
        runs.select(
            "dataset",
            "config",
            "edges_processed",
            "nodes_found",
            runs.edges_per_second > 0,
        ),
        [
            (name, config, 3, node_count, True)
            for name, node_count in (("untidy", 2), ("packed", 1))
            for config in configs
        ],
    )
    report = build_optimization_report(runs)
    assert_rows(
        report.select("experiment_id", "config", report.caching_benefit > 0),
        [
            (n, *row)
            for n in (1, 2)
            for row in (("caching", True), ("repartitioning", None))
        ],
    )


def test_scaling_experiment_sample_sizes_and_report(spark, tmp_path):
    sizes = {"a": 4000, "b": 900}
    edges = [(name, n, n % 30) for name, size in sizes.items() for n in range(size)]
    add_parquet_file(tmp_path / "graph_edges.parquet", edges, EDGES_SCHEMA)
    runs = queries.degree_scaling_experiment(
        spark, str(tmp_path), 7, fractions=(0.25, 1)
    )
    for name, size in sizes.items():
        sampled_run, full_run = runs.filter(runs.dataset == name).collect()
        assert is_plausible(sampled_run.edges_processed, size / 4)
        assert (full_run.edges_processed, full_run.nodes_found) == (size, 30)
    assert sorted(row[:3] for row in rows(build_scaling_report(runs))) == [
        (7, 2, 4.0),
        (8, 2, 4.0),
    ]


def test_scalability_baseline_is_smallest_non_empty_sample(spark, edge_files, tmp_path):
    (tmp_path / "big.txt").write_text("".join(f"{n} {n % 40}\n" for n in range(2000)))
    paths = [str(tmp_path / "big.txt"), *edge_files[3:]]
    baseline_run, full_run = sorted(
        rows(jobs.study_scalability(spark, paths, fractions=(1, 0, 0.1)))
    )
    assert is_plausible(baseline_run[2], 200) and baseline_run[6:] == (None, None)
    efficiency = (1 / full_run[5]) / (0.1 / baseline_run[5])
    assert full_run[:5] == ("big", 1.0, 2000, 40, 50) and full_run[6] == pytest.approx(
        efficiency
    )
    assert full_run[7] == (
        "excellent" if efficiency > 0.8 else "good" if efficiency > 0.6 else "poor"
    )


def test_power_law_flag_requires_both_strict_thresholds(spark):
    histograms = {"yes": (71, 20, 9), "few low": (70, 21, 9), "many high": (71, 19, 10)}
    records = [
        (name, *bucket)
        for name, node_counts in histograms.items()
        for bucket in zip((5, 20, 21), node_counts)
    ]
    distribution = create_dataframe(
        spark, records, "dataset string, in_degree long, node_count long"
    )
    flags = statistics.compute_degree_profile(distribution).select(
        "dataset", "power_law"
    )
    assert_rows(flags, [(name, name == "yes") for name in histograms])


def test_duplicates_are_sampled_independently_regardless_of_partitioning(
    spark, tmp_path
):
    for _ in range(3):
        add_parquet_file(
            tmp_path,
            [("g", 1, 2)] * 5000 + [("g", n, 3) for n in range(5000)],
            EDGES_SCHEMA,
        )

    def count_sampled_edges(seed):
        return Counter(
            rows(sampling.sample_edges(spark.read.parquet(str(tmp_path)), 0.1, seed))
        )

    sampled_counts = count_sampled_edges(42)
    assert is_plausible(sampled_counts["g", 1, 2], 1500) and is_plausible(
        sampled_counts.total(), 3000
    )
    assert max(count for edge, count in sampled_counts.items() if edge[2] == 3) <= 3
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert count_sampled_edges(42) == sampled_counts != count_sampled_edges(43)


def test_sample_is_identical_for_parsed_and_unioned_edges(spark, monkeypatch):
    pairs = [(n % 50, 1) for n in range(1500)] + [(7, 7)] * 1500
    lines = create_dataframe(
        spark, [("g", f"{a},{b}") for a, b in pairs], "dataset string, line string"
    )
    sampled_edges = rows(
        sampling.sample_edges(
            edge_lines.parse_edges_with_delimiter(lines, "comma"), 0.2
        )
    )
    assert is_plausible(sampled_edges.count(("g", 7, 7)), 300) and is_plausible(
        len(sampled_edges), 600
    )
    monkeypatch.setattr(sampling, "_COPIES_PER_TASK", 64)
    odd_df, even_df = (
        create_dataframe(spark, [("g", *pair) for pair in pairs[n::2]], EDGES_SCHEMA)
        for n in (1, 0)
    )
    assert_rows(sampling.sample_edges(odd_df.union(even_df), 0.2), sampled_edges)


def test_edges_are_sampled_without_replacement(spark, odd_tables):
    edge_counts = Counter(load_complete_edges(spark, odd_tables))
    sampled_counts = Counter(rows(queries.edge_sample(spark, odd_tables)))
    assert sampled_counts <= edge_counts and is_plausible(
        sampled_counts.total(), edge_counts.total() / 10
    )


def test_sampling_rejects_out_of_range_fraction(spark, odd_tables):
    with pytest.raises(ValueError, match="between 0 and 1"):
        queries.edge_sample(spark, odd_tables, fraction=10)


def test_sample_series_is_close_to_expected_values(spark):
    data_dir = get_test_data_dir("sf0.01")
    degrees = Counter(
        (dataset, target) for dataset, _, target in load_complete_edges(spark, data_dir)
    )
    series = rows(queries.degree_sample_series(spark, data_dir))
    assert {row[1] for row in series} == set(sampling.DEFAULT_FRACTIONS)
    for dataset, fraction, *metrics, mean in series:
        dataset_degrees = [
            degree for (name, _), degree in degrees.items() if name == dataset
        ]
        expected = [
            fraction * sum(dataset_degrees),
            sum(1 - (1 - fraction) ** d for d in dataset_degrees),
            fraction * max(dataset_degrees),
        ]
        assert (
            metrics == expected
            if fraction == 1
            else all(map(is_plausible, metrics, expected))
        )
        assert mean == metrics[0] / metrics[1]


def test_distinct_count_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    edges = spark.range(200_000).selectExpr(
        "if(id < 10, 'tiny', 'large') AS dataset",
        "id % 90000 AS source",
        "id % 7 - 3 AS target",
    )
    estimates = sorted(rows(statistics.estimate_graph_size(edges)))
    assert estimates[0][1:] == pytest.approx(
        (199_990, 90_000, 7, 90_003, 199_990), rel=0.05
    )
    assert estimates[1] == ("tiny", 10, 10, 7, 13, 10)
    with_duplicates = statistics.estimate_graph_size(edges.union(edges).repartition(3))
    assert_rows(
        with_duplicates, [(name, 2 * total, *rest) for name, total, *rest in estimates]
    )


def test_size_estimates_are_exact_for_small_graphs(spark, odd_tables):
    graphs = defaultdict(list)
    for dataset, source, target in load_complete_edges(spark, odd_tables):
        graphs[dataset].append((source, target))
    expected = []
    for dataset, edges in graphs.items():
        sources, targets = map(set, zip(*edges))
        sizes = map(len, (edges, sources, targets, sources | targets, set(edges)))
        expected.append((dataset, *sizes))
    assert_rows(queries.approx_graph_size(spark, odd_tables), expected)


def test_component_sizes_match_reference(spark, odd_tables):
    edges = [
        ((name, a), (name, b)) for name, a, b in load_complete_edges(spark, odd_tables)
    ]
    in_degrees = Counter(target for _, target in edges)
    expected = [
        (
            *min(nodes),
            len(nodes),
            sum(in_degrees[n] for n in nodes),
            max(in_degrees[n] for n in nodes),
        )
        for nodes in components_of(edges)
    ]
    assert_rows(queries.graph_components(spark, odd_tables), expected)


def test_triangle_counts_match_reference(spark, odd_tables, no_broadcast):
    adjacency = build_adjacency(
        ((name, a), (name, b)) for name, a, b in load_complete_edges(spark, odd_tables)
    )
    adjacency, expected = {
        node: neighbours - {node} for node, neighbours in adjacency.items()
    }, []
    for node, neighbours in adjacency.items():
        connected_pairs = sum(
            len(neighbours & adjacency[neighbour]) for neighbour in neighbours
        )
        degree = len(neighbours)
        expected.append(
            (
                *node,
                degree,
                connected_pairs // 2,
                connected_pairs / (degree * (degree - 1) or 1),
            )
        )
    assert any(row[3] for row in expected)
    assert_rows(queries.graph_triangles(spark, odd_tables), expected)


def test_in_degree_stream_counts_each_file_exactly_once_across_restarts(
    outputs, tmp_path
):
    input_dir = tmp_path / "edges"
    add_parquet_file(
        input_dir, [("a", 1, 2), ("a", 1, 2), ("b", 1, 2), ("a", None, 2)], EDGES_SCHEMA
    )
    live.maintain_in_degrees(str(input_dir), outputs).drain()
    delete_last_commit(outputs, "in_degrees")
    add_parquet_file(input_dir, [("a", 3, 2), ("a", 2**40, 2**40)], EDGES_SCHEMA)
    live.maintain_in_degrees(str(input_dir), outputs).drain()
    assert_rows(
        live.degree_table(outputs).read(), [("a", 2, 3), ("b", 2, 1), ("a", 2**40, 1)]
    )
