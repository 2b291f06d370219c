FROM {{served_winners}}
