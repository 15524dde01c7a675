SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(
        range(32),
        lambda digit: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(hex_digest, 1 + digit // 8 * 10, 10))::BIGINT >> (35 - digit % 8 * 5)) & 31)
        ]
    ), '') AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex_digest,
        min(page_id) OVER (PARTITION BY payload) AS first_id
    FROM pages
)
