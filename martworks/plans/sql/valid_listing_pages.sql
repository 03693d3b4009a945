SELECT page, saved_at, CAST(strlen(html) AS BIGINT) AS bytes, reason IS NULL AS valid, reason
FROM (SELECT page, saved_at, html,
    CASE WHEN contains(lower(html), 'error-page-wrapper') THEN 'error-page-wrapper'
         WHEN contains(lower(html), 'maaf, terjadi kesalahan pada aplikasi') THEN 'maaf, terjadi kesalahan pada aplikasi'
         WHEN contains(lower(html), 'captcha') THEN 'captcha' END AS reason
  FROM listing_pages)
