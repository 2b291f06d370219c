SELECT partition_no, offset_no, try(decode(payload)) AS payload_text FROM text_messages
