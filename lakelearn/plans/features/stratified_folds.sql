-- Each topic's tickets, dealt into five folds in id order.
SELECT ticket_id, topic, ((row_number() OVER (PARTITION BY topic ORDER BY ticket_id) - 1) % 5)::INTEGER AS fold
FROM (SELECT DISTINCT ticket_id, topic FROM tickets WHERE topic IS NOT NULL)
