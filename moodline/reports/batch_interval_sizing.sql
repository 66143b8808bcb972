WITH placed AS (
    SELECT *, floor(epoch_us(arrived_at) / 1e6 / interval_seconds) AS batch_no
    FROM (SELECT *, unnest([1, 2, 5, 10, 30, 60]) AS interval_seconds FROM topic_messages)
),
sized AS (
    SELECT interval_seconds, batch_no,
        count(*) OVER batch AS in_batch,
        count(*) OVER (PARTITION BY interval_seconds, batch_no, topic, partition_no) AS in_partition,
        sum(coalesce(strlen(msg_value), 0)) OVER batch AS bytes
    FROM placed WINDOW batch AS (PARTITION BY interval_seconds, batch_no)
)
SELECT interval_seconds, count(DISTINCT batch_no) AS batches, count(*) / batches AS mean_messages,
    max(in_batch) AS peak_messages, max(in_partition) AS peak_partition_messages,
    max(bytes)::BIGINT AS peak_bytes
FROM sized GROUP BY interval_seconds
