"""Common table expressions (CTEs) shared by the DuckDB reference queries in this package."""

# kept: petitions within the outlier bounds, with mean votes, label, row number and split.
KEPT = """
kept AS (
    SELECT *, (votes > votes_mean)::INT AS label,
           CASE WHEN row_pos <= floor(n_kept * 0.7::DOUBLE) THEN 'train' ELSE 'test' END AS split
    FROM (
        SELECT *, avg(votes) OVER () AS votes_mean, count(*) OVER () AS n_kept,
               row_number() OVER (ORDER BY article_id) AS row_pos
        FROM board
        WHERE votes > 100 AND votes <= 200000
    )
)"""

KEPT_ARCHIVE_CTES = f"board AS (SELECT * FROM petitions), {KEPT}"

# tokens, clean: one row per token of ``texts``, before and after stop-word removal.
CLEAN_TOKENS_CTES = r"""
tokens AS (
    SELECT article_id, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS token
    FROM (SELECT article_id, regexp_extract_all(lower(title), '[^ \t-\r]+') AS pieces FROM texts)
),
clean AS (
    SELECT * FROM tokens
    WHERE token NOT IN (SELECT lower(word) FROM stop_words)
      AND token NOT IN (SELECT lower(word) || '.' FROM stop_words WHERE list_name = 'custom')
)"""

CLEAN_KEPT_CTES = f"texts AS (SELECT * FROM kept), {CLEAN_TOKENS_CTES}"

# cloud: cleaned tokens within the length limit that contain no blocked fragment.
CLOUD_CTE = """
cloud AS (
    SELECT * FROM clean
    WHERE length(token) <= 10 AND NOT EXISTS (
        SELECT 1 FROM blocked_fragments WHERE fragment <> '' AND contains(token, fragment)
    )
)"""

# word_counts, phrases: word cloud counts after plural normalization, and scored bigrams.
PHRASES_CTES = r"""
runs AS (
    SELECT article_id, place, generate_subscripts(found, 1) AS part, unnest(found) AS run
    FROM (SELECT *, regexp_extract_all(token, '[\p{L}\p{N}_][\p{L}\p{N}_'']+') AS found FROM cloud)
),
bare AS (
    SELECT article_id, place, part, regexp_replace(run, '''s$', '') AS word
    FROM runs
    WHERE run NOT IN (SELECT lower(word) FROM stop_words WHERE list_name = 'english')
      AND NOT regexp_full_match(regexp_replace(run, '''s$', ''), '\p{Nd}+')
),
folded AS (
    SELECT article_id, place, part,
           CASE WHEN word LIKE '%s' AND word NOT LIKE '%ss'
                     AND left(word, -1) IN (SELECT word FROM bare)
                THEN left(word, -1) ELSE word END AS word
    FROM bare
),
word_counts AS (SELECT word, count(*) AS n FROM folded GROUP BY word),
pairs AS (
    SELECT word1, word2, one.n AS c1, two.n AS c2, count(*) AS c12,
           (SELECT count(*) FROM folded) AS total
    FROM (
        SELECT word AS word1,
               lead(word) OVER (PARTITION BY article_id ORDER BY place, part) AS word2
        FROM folded
    )
    JOIN word_counts one ON one.word = word1
    JOIN word_counts two ON two.word = word2
    GROUP BY word1, word2, one.n, two.n
),
phrases AS (
    SELECT word1, word2, c1, c2, c12, -2 * (
               c2 * ln(greatest(p, 1e-10)) + (total - c2) * ln(greatest(1 - p, 1e-10))
               - c12 * ln(greatest(p1, 1e-10)) - (c1 - c12) * ln(greatest(1 - p1, 1e-10))
               - (c2 - c12) * ln(greatest(p2, 1e-10))
               - (total - c1 - c2 + c12) * ln(greatest(1 - p2, 1e-10))
           ) AS score
    FROM (
        SELECT *, c2 / total AS p, c12 / c1 AS p1, (c2 - c12) / (total - c1) AS p2
        FROM pairs
        WHERE c1 < total AND c2 < total
    )
    WHERE score > 30
)"""

# words, terms: one row per word of the cleaned tokens, and per n-gram of one to three words.
TERMS_CTES = r"""
words AS (
    SELECT article_id, word,
           (row_number() OVER (PARTITION BY article_id ORDER BY place, part) - 1)::INT AS pos
    FROM (
        SELECT article_id, place, generate_subscripts(found, 1) AS part, unnest(found) AS word
        FROM (SELECT *, regexp_extract_all(token, '[\p{L}\p{N}_]{2,}') AS found FROM clean)
    )
),
terms AS (
    SELECT * FROM (
        SELECT article_id, unnest([1, 2, 3]) AS n_words, pos,
               unnest([word, word || ' ' || word2, word || ' ' || word2 || ' ' || word3]) AS term
        FROM (
            SELECT *, lead(word) OVER in_text AS word2, lead(word, 2) OVER in_text AS word3
            FROM words
            WINDOW in_text AS (PARTITION BY article_id ORDER BY pos)
        )
    )
    WHERE term IS NOT NULL
)"""

# vocabularies: one vocabulary with IDF values for each ``corpus`` in ``members``.
VOCABULARIES_CTE = """
vocabularies AS (
    SELECT corpus, term, cf, df, n_docs,
           (row_number() OVER (PARTITION BY corpus ORDER BY term) - 1)::INT AS term_index,
           ln(n_docs / df) + 1 AS idf, ln((n_docs + 1) / (df + 1)) + 1 AS idf_smooth
    FROM (
        SELECT corpus, term, count(*) AS cf, count(DISTINCT article_id) AS df
        FROM terms JOIN members USING (article_id)
        GROUP BY corpus, term
        HAVING df >= 2
        QUALIFY row_number() OVER (PARTITION BY corpus ORDER BY cf DESC, term) <= 2000
    )
    JOIN (SELECT corpus, count(*) AS n_docs FROM members GROUP BY corpus) USING (corpus)
)"""

# vocabulary, counts, weights: the training vocabulary, with term counts and TF-IDF weights for
# each title in ``kept``.
VECTORS_CTES = f"""
{CLEAN_KEPT_CTES}, {TERMS_CTES},
members AS (SELECT article_id, split AS corpus FROM kept), {VOCABULARIES_CTE},
vocabulary AS (SELECT * FROM vocabularies WHERE corpus = 'train'),
counts AS (
    SELECT article_id, term_index, term, idf, idf_smooth, count(*) AS tf
    FROM terms JOIN vocabulary USING (term)
    GROUP BY ALL
),
weights AS (
    SELECT *, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY article_id)) AS weight
    FROM counts
)"""

# latest: each petition's latest snapshot.
LATEST_SNAPSHOTS_CTE = """
latest AS (
    SELECT * FROM petition_snapshots
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY seen_at DESC, snapshot_id DESC) = 1
)"""
