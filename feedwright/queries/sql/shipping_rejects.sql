SELECT feed_seq, error_no, reason, error_text FROM shipping_errors
