FROM {{archive_winners}}
