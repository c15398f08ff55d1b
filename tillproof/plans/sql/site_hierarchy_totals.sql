WITH RECURSIVE covers(site_code, covered) AS (
    SELECT site_code, site_code FROM sites
    UNION
    SELECT covers.site_code, sites.site_code FROM covers JOIN sites ON parent_code = covered
)
SELECT site_code, count(DISTINCT covered) AS covered_sites, count(tender_id) AS tenders,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount
FROM covers LEFT JOIN tenders ON admsite_code = covered
GROUP BY site_code
