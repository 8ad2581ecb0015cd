SELECT topic, partition_id, count(DISTINCT msg_offset) AS records, count(*) - count(DISTINCT msg_offset) AS copies, min(msg_offset) AS min_offset, max(msg_offset) AS max_offset, max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS gaps FROM click_messages GROUP BY ALL
