from shelterlake.sources.csv_lines import (
    read_numbered_lines,
    find_multiline_blocks,
    select_quote_transitions,
)


def test_multiline_detection_skips_runs_of_single_line_quoted_records(spark, raw):
    lines = ['"a","b"'] * 2000
    for start, end in (63, 64), (100, 130), (511, 513):
        lines[start : end + 1] = ['"a","b', *["c"] * (end - start - 1), 'd"']
    (raw / "a.csv").write_text("\n".join(lines))
    lines_df = read_numbered_lines(spark, [str(raw / "a.csv")])
    assert select_quote_transitions(lines_df).count() < 40
    boundaries_by_block = {
        row.block: row.edges for row in find_multiline_blocks(lines_df).collect()
    }
    assert boundaries_by_block == {0: [63, 64, 100, 130, 511], 1: [511, 513]}
