-- Final history table of the message stream: each distinct message row once.
SELECT DISTINCT * FROM messages
