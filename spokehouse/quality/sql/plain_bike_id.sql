nullif(
    translate(
        regexp_extract(bike_id, '(?s)^ *0*(.*?) *$', 1),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'
    ),
    ''
)
