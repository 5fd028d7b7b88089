-- Current row per receipt: latest update, refunded over purchased over pending at equal times.
SELECT * FROM current_receipts
