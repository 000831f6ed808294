"""Reference DuckDB queries for the corpus jobs with exact results. They read views named after the input tables."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

LINE_DEDUP = r"""
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, line || chr(10) || lead(line) OVER onward || chr(10) || lead(line, 2) OVER onward AS passage
    FROM lines WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
),
later AS (
    SELECT doc_id, place FROM windows WHERE regexp_matches(passage, '[^\x20\x09-\x0D]')
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
),
removed AS (SELECT DISTINCT doc_id, place + unnest([0, 1, 2]) AS place, true AS gone FROM later)
SELECT doc_id,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), '') END AS text,
       count(line) AS n_lines, count(gone) AS n_removed_lines
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""

_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_DECONTAMINATION = f"""
WITH items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS size FROM benchmark WHERE size > 0),
windows AS (
    SELECT item_id, size,
           unnest([words[first : first + size - 1] FOR first IN range(1, len(words) - size + 2)]) AS words
    FROM items
),
docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
onward AS (
    SELECT doc_id, generate_subscripts(words, 1) AS first,
           unnest([words[place : place + 12] FOR place IN range(1, len(words) + 1)]) AS words
    FROM docs
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first, first + size)) AS place
    FROM onward o JOIN windows w ON o.words[1] = w.words[1] AND o.words[1 : size] = w.words
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

NGRAM_JACCARD_JOIN = rf"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[first : first + 2], ' ')
        FOR first IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0
    ]) AS shingles
    FROM docs
),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(member) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
