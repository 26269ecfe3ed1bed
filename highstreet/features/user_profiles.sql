-- Friends, votes sent and compliments received of every account row.
SELECT user_id, name, member_since,
    coalesce(len(string_split(friends, ', ')), -1)::INT AS friends_number, fans,
    useful::BIGINT + funny + cool AS total_rate_value_sent,
    compliment_hot::BIGINT + compliment_more + compliment_profile + compliment_cute
        + compliment_list + compliment_note + compliment_plain + compliment_cool
        + compliment_funny + compliment_writer + compliment_photos AS total_compliment_received
FROM site_users
