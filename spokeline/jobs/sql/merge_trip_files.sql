FROM {{amended_trips}}
