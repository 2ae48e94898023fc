"""DuckDB reference SQL for testing the parts of the text queries that SQL can express."""

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

QUALITY_COUNTS = rf"""
    WITH parts AS (
        SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_SQL.format(text="text")} AS words,
               list_filter(string_split(whole, chr(10)),
                           lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
        FROM documents
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM parts
    ), windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER five AS content FROM placed
        WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY count(*) OVER five = 5
    ), repeated AS (
        SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
    ), covered AS (
        SELECT doc_id, count(DISTINCT place + step) AS n
        FROM repeated, range(5) AS steps(step) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM parts LEFT JOIN covered USING (doc_id)
"""

DEDUPLICATED_LINES = r"""
    WITH split AS (
        SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents
    ), lines AS (
        SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place FROM split
    ), filled AS (
        SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS core
        FROM lines WHERE core != ''
    ), windows AS (
        SELECT doc_id, place, lead(place, 2) OVER onward AS last_place,
               [core, lead(core) OVER onward, lead(core, 2) OVER onward] AS content
        FROM filled WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY last_place IS NOT NULL
    ), later AS (
        FROM windows QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
    ), covered AS (
        SELECT DISTINCT doc_id, unnest(range(place, last_place + 1)) AS place, true AS gone
        FROM later
    ), rebuilt AS (
        SELECT doc_id, count(gone) AS removed,
               string_agg(line, chr(10) ORDER BY place) FILTER (WHERE gone IS NULL) AS rest
        FROM lines LEFT JOIN covered USING (doc_id, place) GROUP BY doc_id
    )
    SELECT doc_id, if(removed > 0, coalesce(rest, ''), documents.text) AS text,
           coalesce(removed, 0) AS n_removed_lines
    FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE parts AS (
        SELECT doc_id, {_WORDS_SQL.format(text=_LOWER_SQL)} AS words FROM documents
    ), sets AS (
        SELECT doc_id, if(len(words) < 2, words, list_distinct(list_transform(
            list_zip(words[:-2], words[2:]), lambda pair: pair[1] || ' ' || pair[2]))) AS shingles
        FROM parts
    ), held AS (
        SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
    ), links AS (
        SELECT a.doc_id AS one, b.doc_id AS other FROM held a JOIN held b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
    ), reach AS (
        SELECT doc_id, doc_id AS reached FROM sets
        UNION
        SELECT doc_id, other FROM reach JOIN links ON reached = one
    ), lowest AS (
        SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id
    )
    SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
    FROM sets JOIN lowest USING (doc_id)
"""

SOURCE_TARGETS = f"""
    WITH sized AS (
        SELECT doc_id, source, len({_WORDS_SQL.format(text="text")}) AS size FROM documents
    ), sources AS (
        SELECT source, sum(size)::BIGINT AS source_size,
               [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
        FROM sized GROUP BY source
    ), levels AS (
        SELECT *, (2 * sum(source_size) OVER uncapped - 0.5 * sum(source_size) OVER ())::DOUBLE
                  / sum(weight) OVER uncapped AS level
        FROM sources
        WINDOW uncapped AS (ORDER BY source_size / weight DESC, source ROWS UNBOUNDED PRECEDING)
    ), targets AS (
        SELECT *, least(2 * source_size, weight * max(level) OVER ()) AS target FROM levels
    )
    SELECT doc_id, size, source_size, target
    FROM sized JOIN targets ON sized.source IS NOT DISTINCT FROM targets.source
"""

# Requires a crc32 UDF for strings, since DuckDB has no built-in equivalent.
UNIGRAM_SCORES = f"""
    WITH folds AS MATERIALIZED (
        SELECT doc_id, text, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out FROM documents
    ), tokens AS (
        SELECT doc_id, held_out, unnest(list_append({_WORDS_SQL.format(text=_LOWER_SQL)}, '')) AS token
        FROM folds
    ), counts AS (
        SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
    ), totals AS (
        SELECT coalesce(sum(seen), 0)::BIGINT AS total, count(*) AS kinds FROM counts
    )
    SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, total AS train_tokens,
           sum(log10((coalesce(seen, 0) + 1) / (total + kinds + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals
    GROUP BY doc_id, held_out, total
"""
