SELECT customer_number, shipping_methods, first_seq, last_seq FROM last_streaks
