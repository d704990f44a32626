SELECT * FROM ${typed_rows} WHERE origin = 'staging'
