SELECT payload FROM text_messages
