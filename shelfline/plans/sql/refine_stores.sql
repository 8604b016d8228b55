SELECT * EXCLUDE (precedence) FROM typed_stores WHERE precedence = 1
