SELECT * FROM {{text_words}} WHERE prefix(column_name, 'review_comment_')
