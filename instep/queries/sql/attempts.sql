-- The distinct deliveries.
SELECT DISTINCT *, coalesce(status_code BETWEEN 200 AND 299, false) AS ok,
       floor(epoch_us(sent_at) / 1e6)::BIGINT AS sent_second
FROM deliveries
