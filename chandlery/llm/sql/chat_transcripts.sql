WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS who, coalesce(text, '') AS said,
        sha256(concat_ws(':', length(who), who, said)) AS digest
    FROM conversations
    WHERE conv_id IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn, digest) - 1 AS place
    FROM turns
), chats AS (
    SELECT conv_id, count(*) AS n_turns, string_agg(digest ORDER BY place) AS digests
    FROM numbered
    GROUP BY conv_id
), maximal AS (
    SELECT min(conv_id) AS conv_id, n_turns, count(*) AS n_copies
    FROM chats
    WHERE NOT EXISTS (FROM chats AS longer WHERE starts_with(longer.digests, chats.digests || ','))
    GROUP BY n_turns, digests
)
SELECT conv_id, n_turns, n_copies, place // 10000 AS part,
    string_agg('<|im_start|>' || who || chr(10) || said || '<|im_end|>' || chr(10), ''
        ORDER BY place) AS text
FROM maximal JOIN numbered USING (conv_id)
GROUP BY ALL
