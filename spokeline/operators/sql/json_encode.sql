FROM {{stored_winner_payloads}}
