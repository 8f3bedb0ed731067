-- Train/test flag of each training listing: the first 32 bits of md5('69:<listing_id>') over 2^32, below 0.33.
SELECT listing_id,
       CAST(('0x' || substr(md5('69:' || CAST(listing_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.33 AS is_test
FROM (SELECT DISTINCT listing_id FROM dialer_training) t
