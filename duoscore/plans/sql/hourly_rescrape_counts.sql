-- Distinct events and distinct links per UTC hour of scraped_at.
SELECT date_trunc('hour', timezone('UTC', scraped_at)) AS hour_start,
       count(DISTINCT scrape_id) AS num_events, count(DISTINCT link) AS num_links
FROM listing_rescrapes GROUP BY 1 ORDER BY 1
