"""DuckDB reference SQL that defines the expected results of some of the corpus queries."""

QUALITY_RULE_RESULTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS phrase
    FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeats FROM repeated, range(3) AS steps(step) GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed
        AND 10 * n_symbols <= n_words
        AND 5 * len(regexp_extract_all(whole, '\p{Lu}')) <= 2 * word_chars
        AND 2 * len(regexp_extract_all(whole, '[0-9]')) <= word_chars
        AND word_chars BETWEEN 2.5 * n_words AND 15 * n_words
        AND 2 * n_dup_lines <= len(lines) AS kept
FROM split LEFT JOIN covered USING (doc_id)
"""

DEDUPLICATED_TEXTS = r"""
WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split
), trimmed AS (
    SELECT doc_id, place, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS core FROM lines WHERE core <> ''
), windows AS (
    SELECT doc_id, place, lead(place, 2) OVER along AS last,
        [core, lead(core) OVER along, lead(core, 2) OVER along] AS passage
    FROM trimmed WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), later AS (
    SELECT * FROM windows WHERE last IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, last + 1)) AS place, true AS gone FROM later
)
SELECT doc_id,
    CASE WHEN count(line) > 0 THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), '') END
        AS text,
    count(gone) AS removed_lines
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id, place)
GROUP BY doc_id
"""

PAGE_CAPTURES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS response,
        unhex(sha1(payload))::BIT::VARCHAR AS bits
    FROM pages
)
SELECT page_id,
    strlen(payload) AS payload_bytes,
    array_to_string(list_transform(
        range(1, 160, 5), lambda n: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || bits[n:n + 4])::INT]
    ), '') AS payload_digest,
    CASE WHEN page_id = response THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(response, page_id) AS refers_to
FROM payloads
"""
