"""DuckDB SQL reference queries that give the expected output of the corpus jobs in tests."""

BOILERPLATE_FREE_TEXTS = """
WITH lines AS (
    SELECT doc_id, source, md5(text) AS page, line, number, trim(line, ' ' || chr(9) || chr(13)) AS trimmed
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, number)
), totals AS (
    SELECT source, count(DISTINCT text) AS n_pages FROM documents GROUP BY source
), judged AS (
    SELECT lines.*, count(DISTINCT page) OVER (PARTITION BY lines.source, trimmed) AS n_with_line,
           trimmed <> '' AND n_with_line > 1 AND n_with_line / n_pages > 0.05 AS dropped
    FROM lines JOIN totals ON lines.source IS NOT DISTINCT FROM totals.source
), rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '') AS text,
           count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped_lines
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, rebuilt.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped_lines, 0) AS n_dropped_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""
