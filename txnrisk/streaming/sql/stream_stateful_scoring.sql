WITH messages AS {{scored_topic}}
SELECT this.message_id, this.card_id, this.score,
       count(other.message_id) AS recent_count,
       if(recent_count >= 3, round(this.score * 1000 + 300) / 1000, this.score) AS stateful_score,
       stateful_score >= 1 AS is_alert
FROM messages AS this
LEFT JOIN messages AS other
    ON other.card_id = nullif(this.card_id, '')
   AND other.broker_ts >= this.broker_ts - INTERVAL 10 MINUTE
   AND (other.broker_ts, other.message_id) < (this.broker_ts, this.message_id)
GROUP BY this.message_id, this.card_id, this.score
