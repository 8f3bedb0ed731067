-- Distinct stored workflow codes of every open listing; none gives one NULL code.
SELECT DISTINCT l.listing_id, w.code
FROM loan_listings l
LEFT JOIN listing_workflows w ON w.listing_id = l.listing_id
WHERE l.is_active
