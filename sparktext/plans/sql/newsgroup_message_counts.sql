-- Distinct messages and raw lines per newsgroup.
SELECT newsgroup, count(DISTINCT message_id)::BIGINT AS messages, count(*)::BIGINT AS lines
FROM group_messages GROUP BY ALL
