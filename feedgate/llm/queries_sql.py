"""DuckDB equivalents of the queries in `queries` that can be expressed in SQL."""

MAXIMAL_TRANSCRIPTS = """
WITH turns AS (
    SELECT DISTINCT conv_id, coalesce(turn, 9223372036854775807) AS turn,
           coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations
), rendered AS (
    SELECT *, (rank() OVER (PARTITION BY conv_id ORDER BY floor(turn / 1000)) - 1) // 1000 AS part,
           row_number() OVER (PARTITION BY conv_id
               ORDER BY turn, role, md5(concat_ws(':', length(role), role, text))) AS place,
           '<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10) AS piece
    FROM turns
), distinct_chats AS (
    SELECT pieces, min(conv_id) AS conv_id, count(*) AS n_copies
    FROM (SELECT conv_id, list(piece ORDER BY place) AS pieces FROM rendered GROUP BY conv_id)
    GROUP BY pieces
), continued AS (
    SELECT unnest([pieces[:n] FOR n IN range(1, len(pieces))]) AS pieces FROM distinct_chats
), located AS (
    SELECT *, CAST(sum(length(piece)) OVER so_far - 1 AS bigint) AS stop
    FROM rendered WINDOW so_far AS (PARTITION BY conv_id, part ORDER BY place)
)
SELECT kept.conv_id, part, count(*) AS n_turns, n_copies,
       string_agg(piece, '' ORDER BY place) AS text,
       coalesce(list({'start': stop - length(located.text || '<|im_end|>'), 'end': stop}
                     ORDER BY place) FILTER (role = 'assistant'), []) AS trained_spans
FROM (SELECT * FROM distinct_chats ANTI JOIN continued USING (pieces)) AS kept
JOIN located ON located.conv_id IS NOT DISTINCT FROM kept.conv_id
GROUP BY kept.conv_id, part, n_copies
"""

QUALITY_VERDICTS = r"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
           unnest([words[n:n + 2] FOR n IN range(1, len(words) - 1)]) AS phrase
    FROM docs
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
         range(3) AS steps(step)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
           sum(length(line)) - length(string_agg(DISTINCT line, '')) AS dup_line_chars
    FROM (SELECT doc_id, unnest(string_split(whole, chr(10))) AS line FROM docs)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
           length(regexp_replace(whole, '[^\pL\pM]', '', 'g')) AS letters,
           len(regexp_extract_all(whole, '\p{Lu}')) AS capitals,
           100 * coalesce(dup_line_chars, 0) > 30 * length(whole) AS repeats_lines
    FROM docs LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)
)
SELECT * EXCLUDE (letters, capitals, repeats_lines),
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT (base_failed OR repeats_lines) AND 10 * n_symbols <= n_words
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words
           AND 2 * letters >= word_chars AND 100 * capitals <= 60 * letters AS kept
FROM measured
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([words[n:n + 9] FOR n IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM (SELECT item_id, {_WORDS} AS words FROM benchmark) WHERE len(words) > 0
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([words[n:n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, CAST(item_id AS text) AS item, unnest(range(start, start + size)) AS place
          FROM runs JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
