"""Every job with a DuckDB statement returns the same rows as the statement.

Run on the smallest scale and on the deliberately dirty copy of the tables
(nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest
from sextant.plans import automata, graph, streams, text
from tests.conftest import bag, duck

CASES = {
    "word_count": (text.word_count, text.WORD_COUNT_SQL),
    "mean_word_length": (text.mean_word_length, text.MEAN_WORD_LENGTH_SQL),
    "anagram_class_count": (text.anagram_class_count, text.ANAGRAM_CLASS_COUNT_SQL),
    "line_search_a_b": (text.line_search_a_b, text.MATCH_LINES_SQL),
    "load_text_lines": (text.load_text_lines, text.LOAD_TEXT_LINES_SQL),
    "file_keywords": (text.file_keywords, text.FILE_KEYWORDS_SQL),
    "tokens_per_line": (text.tokens_per_line, text.TOKENS_PER_LINE_SQL),
    "tokenize_lines": (text.tokenize_lines, text.TOKENIZE_LINES_SQL),
    "heavy_hitter_words": (text.heavy_hitter_words, text.HEAVY_HITTER_WORDS_SQL),
    "word_length_histogram": (text.word_length_histogram, text.WORD_LENGTH_HISTOGRAM_SQL),
    "anagram_signatures": (text.anagram_signatures, text.ANAGRAM_SIGNATURES_SQL),
    "lines_containing": (text.lines_containing, text.LINES_CONTAINING_SQL),
    "validate_text_lines": (text.validate_text_lines, text.VALIDATE_TEXT_LINES_SQL),
    "match_lines": (text.match_lines, text.MATCH_LINES_SQL),
    "count_matching_lines": (text.count_matching_lines, text.COUNT_MATCHING_LINES_SQL),
    "top_words": (text.top_words, text.TOP_WORDS_SQL),
    "word_count_per_file": (text.word_count_per_file, text.WORD_COUNT_PER_FILE_SQL),
    "distinct_word_count": (text.distinct_word_count, text.DISTINCT_WORD_COUNT_SQL),
    "anagram_groups": (text.anagram_groups, text.ANAGRAM_GROUPS_SQL),
    "largest_anagram_groups": (text.largest_anagram_groups, text.LARGEST_ANAGRAM_GROUPS_SQL),
    "longest_words": (text.longest_words, text.LONGEST_WORDS_SQL),
    "match_counts_per_file": (text.match_counts_per_file, text.MATCH_COUNTS_PER_FILE_SQL),
    "mean_word_length_per_file": (text.mean_word_length_per_file, text.MEAN_WORD_LENGTH_PER_FILE_SQL),
    "file_line_stats": (text.file_line_stats, text.FILE_LINE_STATS_SQL),
    "word_count_report": (text.word_count_report, text.WORD_COUNT_REPORT_SQL),
    "streaming_word_count": (streams.streaming_word_count, text.WORD_COUNT_SQL),
    "streaming_match_counts": (streams.streaming_match_counts, text.COUNT_MATCHING_LINES_SQL),
    "windowed_word_count": (streams.windowed_word_count, streams.WINDOWED_WORD_COUNT_SQL),
    "streaming_mean_word_length": (streams.streaming_mean_word_length, text.MEAN_WORD_LENGTH_SQL),
    "streaming_anagram_class_count": (streams.streaming_anagram_class_count, text.ANAGRAM_CLASS_COUNT_SQL),
    "streaming_line_search": (streams.streaming_line_search, text.MATCH_LINES_SQL),
    "upsert_word_counts": (streams.upsert_word_counts, text.WORD_COUNT_SQL),
    "minimize_dfa": (automata.minimize_dfa, automata.MINIMIZE_DFA_SQL),
    "minimize_dfa_from_files": (automata.minimize_dfa_from_files, automata.MINIMIZE_DFA_FROM_FILES_SQL),
    "shortest_accepted_words": (automata.shortest_accepted_words, automata.SHORTEST_ACCEPTED_WORDS_SQL),
    "dfa_reachable_states": (automata.dfa_reachable_states, automata.DFA_REACHABLE_STATES_SQL),
    "parse_vertex_lines": (automata.parse_vertex_lines, automata.PARSE_VERTEX_LINES_SQL),
    "parse_edge_lines": (automata.parse_edge_lines, automata.PARSE_EDGE_LINES_SQL),
    "successor_signatures": (automata.successor_signatures, automata.SUCCESSOR_SIGNATURES_SQL),
    "refine_partition_rounds": (automata.refine_partition_rounds, automata.REFINE_PARTITION_ROUNDS_SQL),
    "successor_diversity": (automata.successor_diversity, automata.SUCCESSOR_DIVERSITY_SQL),
    "early_stop_partition": (automata.early_stop_partition, automata.EARLY_STOP_PARTITION_SQL),
    "validate_dfa": (automata.validate_dfa, automata.VALIDATE_DFA_SQL),
    "equivalence_class_sizes": (automata.equivalence_class_sizes, automata.EQUIVALENCE_CLASS_SIZES_SQL),
    "quotient_transitions": (automata.quotient_transitions, automata.QUOTIENT_TRANSITIONS_SQL),
    "refinement_class_counts": (automata.refinement_class_counts, automata.REFINEMENT_CLASS_COUNTS_SQL),
    "dfa_class_report": (automata.dfa_class_report, automata.DFA_CLASS_REPORT_SQL),
    "minimization_summary": (automata.minimization_summary, automata.MINIMIZATION_SUMMARY_SQL),
    "build_graph_vertices": (graph.build_graph_vertices, graph.BUILD_GRAPH_VERTICES_SQL),
    "edge_triplets": (graph.edge_triplets, graph.EDGE_TRIPLETS_SQL),
    "triangle_counts": (graph.triangle_counts, graph.TRIANGLE_COUNTS_SQL),
    "min_incoming_candidates": (graph.min_incoming_candidates, graph.MIN_INCOMING_CANDIDATES_SQL),
    "relaxable_arcs": (graph.relaxable_arcs, graph.RELAXABLE_ARCS_SQL),
    "validate_arcs": (graph.validate_arcs, graph.VALIDATE_ARCS_SQL),
    "collapse_parallel_arcs": (graph.collapse_parallel_arcs, graph.COLLAPSE_PARALLEL_ARCS_SQL),
    "negative_cycle_check": (graph.negative_cycle_check, graph.NEGATIVE_CYCLE_CHECK_SQL),
    "reachability_summary": (graph.reachability_summary, graph.REACHABILITY_SUMMARY_SQL),
    "unreachable_vertices": (graph.unreachable_vertices, graph.UNREACHABLE_VERTICES_SQL),
    "distance_histogram": (graph.distance_histogram, graph.DISTANCE_HISTOGRAM_SQL),
    "out_degrees": (graph.out_degrees, graph.OUT_DEGREES_SQL),
    "in_degrees": (graph.in_degrees, graph.IN_DEGREES_SQL),
    "seeded_shortest_paths": (graph.seeded_shortest_paths, graph.SEEDED_SHORTEST_PATHS_SQL),
    "single_source_distances": (graph.single_source_distances, graph.SINGLE_SOURCE_DISTANCES_SQL),
    "hop_count_distances": (graph.hop_count_distances, graph.HOP_COUNT_DISTANCES_SQL),
    "hop_limited_distances": (graph.hop_limited_distances, graph.HOP_LIMITED_DISTANCES_SQL),
    "relax_distances_once": (graph.relax_distances_once, graph.RELAX_DISTANCES_ONCE_SQL),
    "nearest_source": (graph.nearest_source, graph.NEAREST_SOURCE_SQL),
    "init_distances": (graph.init_distances, graph.INIT_DISTANCES_SQL),
    "vertex_program_rounds": (graph.vertex_program_rounds, graph.VERTEX_PROGRAM_ROUNDS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_small(spark, small, name):
    job, sql = CASES[name]
    df = job(spark, small)
    assert bag(df.collect()) == bag(duck(small, sql))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


# Jobs that must fail on the dirty copy (two classes for one state, two targets
# for one (src, symbol)) are checked in test_automata instead.
ODD_FAILING = {"minimize_dfa", "refine_partition_rounds", "early_stop_partition",
               "equivalence_class_sizes", "quotient_transitions", "refinement_class_counts", "dfa_class_report",
               "minimization_summary"}


@pytest.mark.parametrize("name", sorted(set(CASES) - ODD_FAILING))
def test_matches_duckdb_odd(spark, data_root, name):
    odd = f"{data_root}/odd"
    job, sql = CASES[name]
    assert bag(job(spark, odd).collect()) == bag(duck(odd, sql))
