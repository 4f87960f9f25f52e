-- Distinct outbox rows with their first issue and number of copies.
SELECT click_id, issue, copies FROM (
  SELECT click_id,
         CASE WHEN seller_id IS NULL THEN 'null_seller'
              WHEN "timestamp" IS NULL THEN 'null_timestamp'
              WHEN "timestamp" = 0 THEN 'zero_timestamp'
              WHEN ad_id IS NULL THEN 'null_ad'
              WHEN page_url IS NULL THEN 'null_page' END AS issue,
         count(*) AS copies
  FROM ad_clicks
  GROUP BY ALL
)
WHERE issue IS NOT NULL
