-- Messages the archive job consumes: every row of the topic.
SELECT count(*)::BIGINT AS received FROM topic_messages
