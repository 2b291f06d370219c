FROM winner_messages
