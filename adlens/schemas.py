"""Column lists and schemas shared by the pipeline and its reports."""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 raw ad-log fields, in the order the day's JSON log delivers them.
RAW_LOG_COLUMNS = [
    "ip", "sessionid", "advertisersid", "adorderid", "adcreativeid", "adplatformproviderid",
    "sdkversion", "adplatformkey", "putinmodeltype", "requestmode", "adprice", "adppprice",
    "requestdate", "appid", "appname", "uuid", "device", "client", "osversion", "density",
    "pw", "ph", "ispid", "ispname", "networkmannerid", "networkmannername", "iseffective",
    "isbilling", "adspacetype", "adspacetypename", "devicetype", "processnode", "apptype",
    "district", "paymode", "isbid", "bidprice", "winprice", "iswin", "cur", "rate",
    "cnywinprice", "imei", "mac", "idfa", "openudid", "androidid", "rtbprovince", "rtbcity",
    "rtbdistrict", "rtbstreet", "storeurl", "realip", "isqualityapp", "bidfloor", "aw", "ah",
    "imeimd5", "macmd5", "idfamd5", "openudidmd5", "androididmd5", "imeisha1", "macsha1",
    "idfasha1", "openudidsha1", "androididsha1", "uuidunknow", "userid", "iptype",
    "initbidprice", "adpayment", "agentrate", "lomarkrate", "adxrate", "title", "keywords",
    "tagid", "callbackdate", "channelid", "mediatype", "email", "tel", "sex", "age",
]

# Raw fields that hold whole numbers (ids, codes, 0/1 flags) and amounts; all others are text.
_WHOLE_NUMBERS = {
    "advertisersid", "adorderid", "adcreativeid", "adplatformproviderid", "putinmodeltype", "requestmode",
    "client", "pw", "ph", "ispid", "networkmannerid", "iseffective", "isbilling", "adspacetype", "devicetype",
    "processnode", "apptype", "paymode", "isbid", "iswin", "isqualityapp", "aw", "ah", "iptype", "mediatype",
}
_AMOUNTS = {
    "adprice", "adppprice", "bidprice", "winprice", "rate", "cnywinprice", "bidfloor", "initbidprice",
    "adpayment", "agentrate", "lomarkrate", "adxrate",
}

RAW_LOG_SCHEMA = T.StructType([
    T.StructField(c, T.LongType() if c in _WHOLE_NUMBERS else T.DoubleType() if c in _AMOUNTS else T.StringType())
    for c in RAW_LOG_COLUMNS
])

# The 88 detail-table (ODS) columns in table order: the raw fields with the
# three geography columns placed where the stored table keeps them.
ODS_COLUMNS = [
    "ip", "sessionid", "advertisersid", "adorderid", "adcreativeid", "adplatformproviderid",
    "sdkversion", "adplatformkey", "putinmodeltype", "requestmode", "adprice", "adppprice",
    "requestdate", "appid", "appname", "uuid", "device", "client", "osversion", "density",
    "pw", "ph", "provincename", "cityname", "ispid", "ispname", "isp", "networkmannerid",
    "networkmannername", "iseffective", "isbilling", "adspacetype", "adspacetypename",
    "devicetype", "processnode", "apptype", "district", "paymode", "isbid", "bidprice",
    "winprice", "iswin", "cur", "rate", "cnywinprice", "imei", "mac", "idfa", "openudid",
    "androidid", "rtbprovince", "rtbcity", "rtbdistrict", "rtbstreet", "storeurl", "realip",
    "isqualityapp", "bidfloor", "aw", "ah", "imeimd5", "macmd5", "idfamd5", "openudidmd5",
    "androididmd5", "imeisha1", "macsha1", "idfasha1", "openudidsha1", "androididsha1",
    "uuidunknow", "userid", "iptype", "initbidprice", "adpayment", "agentrate", "lomarkrate",
    "adxrate", "title", "keywords", "tagid", "callbackdate", "channelid", "mediatype",
    "email", "tel", "sex", "age",
]

# Funnel measures in the order the raw funnel emits them.
FUNNEL_MEASURES = [
    "origin_request", "valid_request", "ad_request", "bid_cnt", "bid_success_cnt",
    "ad_display_cnt", "ad_click_cnt", "medium_display_cnt", "medium_click_cnt",
    "ad_consumption", "ad_cost",
]

# Report columns after the group keys, in stored report order.
REPORT_MEASURES = [
    "origin_request", "valid_request", "ad_request", "bid_cnt", "bid_success_cnt",
    "bid_success_rate", "ad_display_cnt", "ad_click_cnt", "ad_click_rate",
    "ad_consumption", "ad_cost",
]

PERSON_SCHEMA = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("info", T.StructType([
        T.StructField("home", T.StringType()),
        T.StructField("work", T.StringType()),
    ])),
])

WORD_COUNT_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("cnt", T.IntegerType()),
])
