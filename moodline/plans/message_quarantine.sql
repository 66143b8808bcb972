SELECT topic, partition_no, msg_offset, outcome AS reason, msg_value
FROM messages WHERE outcome NOT IN ('accepted', 'other_language')
