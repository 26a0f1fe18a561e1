SELECT content_id, title AS content_name, channel_id FROM placed WHERE starts_with(lower(title), 'treinômetro')
