-- Each campaign labelled by how much of it the behavioural data observes.
SELECT *,
       CASE WHEN start_date IS NULL OR end_date IS NULL THEN NULL
            WHEN start_date > DATE '2026-08-15' THEN 'unobserved'
            WHEN end_date > DATE '2026-08-15' THEN 'partial'
            ELSE 'full' END AS observation_status
FROM marketing_campaigns
