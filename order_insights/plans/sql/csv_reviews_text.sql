SELECT drop_id, record_no, text['review_id'] AS review_id, text['order_id'] AS order_id,
       text['review_comment_title'] AS review_comment_title,
       text['review_comment_message'] AS review_comment_message
FROM {{drop_records}}
WHERE target_table = 'raw_reviews'
