SELECT file_name, line_no, filed.id, count(sent_at) AS matches, min(sent_at) AS first_sent_at
FROM {{filed_trips}} AS filed
LEFT JOIN {{sent_trips}} AS sent
       ON sent.id = filed.id AND sent_at BETWEEN arrived_at - INTERVAL 48 HOUR AND arrived_at + INTERVAL 24 HOUR
WHERE filed.id IS NOT NULL
GROUP BY ALL
