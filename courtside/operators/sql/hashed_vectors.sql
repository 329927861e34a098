-- The hashing embedder over every knowledge text and every notable ace's search text:
-- lower-case, split on runs of spaces, tabs and line breaks, count tokens in 32 buckets
-- by the first 8 hex digits of their MD5, scale to unit length (zero stays zero).
SELECT kind, id, list_transform(counts, lambda x: CASE WHEN norm > 0 THEN x / norm ELSE x END) AS vec
FROM (
    SELECT kind, id, counts, sqrt(list_reduce(list_transform(counts, lambda x: x * x), lambda a, b: a + b, 0.0)) AS norm
    FROM (
        SELECT kind, id,
               list_transform(range(32), lambda i: CAST(coalesce(map_from_entries(entries)[i], 0) AS DOUBLE)) AS counts
        FROM (
            SELECT t.kind, t.id,
                   list(struct_pack(k := b, v := n)) FILTER (WHERE b IS NOT NULL) AS entries
            FROM texts t
            LEFT JOIN (
                SELECT kind, id, CAST(CAST(('0x' || substr(md5(tok), 1, 8)) AS UBIGINT) % 32 AS BIGINT) AS b, count(*) AS n
                FROM (SELECT kind, id, unnest(regexp_split_to_array(lower(text), '[ \t\r\n]+')) AS tok FROM texts)
                WHERE tok <> ''
                GROUP BY ALL
            ) c ON c.kind = t.kind AND c.id = t.id
            GROUP BY t.kind, t.id
        )
    )
)
