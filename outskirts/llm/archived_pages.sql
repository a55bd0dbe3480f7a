WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits
    FROM pages
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * place + 1, 5))::INT + 1] FOR place IN range(32)
       ], '') AS payload_digest,
       if(page_id IS DISTINCT FROM last_id, 'revisit', 'response') AS record_type,
       if(page_id IS DISTINCT FROM last_id, last_id, NULL) AS refers_to
FROM payloads
