SELECT * FROM {{text_words}} WHERE suffix(column_name, '_city')
