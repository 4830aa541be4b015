SELECT page_id, (generate_subscripts(items, 1) - 1)::INTEGER AS item_index,
    unnest(items) ->> '$.id' AS id,
    unnest(items) ->> '$.type' AS type,
    unnest(items) ->> '$.attributes.publishOn' AS attributes_publish_on,
    unnest(items) ->> '$.attributes.title' AS attributes_title,
    unnest(items) ->> '$.attributes.commentCount' AS attributes_comment_count,
    unnest(items) ->> '$.attributes.isLockedPro' AS attributes_is_locked_pro,
    unnest(items) ->> '$.attributes.gettyImageUrl' AS attributes_getty_image_url,
    unnest(items) ->> '$.attributes.videoPreviewUrl' AS attributes_video_preview_url,
    unnest(items) ->> '$.attributes.videoDuration' AS attributes_video_duration,
    unnest(items) ->> '$.relationships.author.data.id' AS relationships_author_data_id,
    unnest(items) ->> '$.relationships.author.data.type' AS relationships_author_data_type,
    unnest(items) ->> '$.relationships.primaryTickers.data' AS relationships_primary_tickers_data,
    unnest(items) ->> '$.relationships.secondaryTickers.data' AS relationships_secondary_tickers_data,
    unnest(items) ->> '$.relationships.otherTags.data' AS relationships_other_tags_data
FROM checked_pages
