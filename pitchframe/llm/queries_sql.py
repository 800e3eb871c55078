"""DuckDB reference queries for the jobs in ``queries`` that can be expressed in SQL."""

# Compares every pair of documents that share a shingle, then finds connected components with a
# recursive CTE.
JACCARD_CLASSES = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingled AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words) - 1, 2)),
        lambda start: array_to_string(words[start:start + 2], ' '))) AS shingle
    FROM worded WHERE len(words) > 0),
sized AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingled USING (doc_id) GROUP BY doc_id),
sharing AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS shared
    FROM shingled a JOIN shingled b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a.doc_id, other_id
    FROM sharing JOIN sized a USING (doc_id) JOIN sized b ON b.doc_id = other_id
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, n_shingles, min(origin) AS component_id
FROM sized JOIN reached USING (doc_id) GROUP BY ALL
"""

# A word is part of a repeated span of at least n words if and only if it is part of a repeated
# n-gram, so sliding windows give the same result as the suffix array.
QUALITY_VERDICTS = r"""
WITH
worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS MATERIALIZED (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
windows AS (
    SELECT row_no, place, width, count(*) OVER ahead AS filled,
        md5(string_agg(word, ' ') OVER ahead) AS phrase
    FROM placed, (VALUES (3), (5), (201)) AS widths(width)
    WINDOW ahead AS (
        PARTITION BY row_no, width ORDER BY place
        ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING)),
repeated AS (
    SELECT row_no, width, place FROM windows WHERE filled = width
    QUALIFY count(*) OVER (PARTITION BY row_no, width, phrase) > 1),
covered AS (
    SELECT row_no, count(*) FILTER (width = 3) AS in_phrases,
        sum(length(word)) FILTER (width = 5) AS in_passages, bool_or(width = 201) AS too_long
    FROM (SELECT DISTINCT row_no, width, unnest(range(place, place + width)) AS place FROM repeated)
    JOIN placed USING (row_no, place) GROUP BY row_no),
lined AS (
    SELECT *, list_filter(string_split(text, chr(10)),
        lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM worded)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(in_phrases, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    coalesce(in_passages, 0) / greatest(word_chars, 1) AS covered_fraction,
    NOT (base_failed OR covered_fraction > 0.3e0 OR coalesce(too_long, false)) AS kept
FROM lined LEFT JOIN covered USING (row_no)
"""
